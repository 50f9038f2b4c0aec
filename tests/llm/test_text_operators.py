"""Text operators against plain loops over small made-up texts, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessellate.llm import components, decontaminate, licenses, packing, quality, simhash, substring, suffix, url_rules
from tessellate.llm.queries import tokenizer_file
from tessellate.llm.text import SPACED, texts_of, words_of

import pyarrow as pa


def made_up_texts(seed=3, n=120):
    """Invented texts with shared passages, copies, odd white space, nulls and empties."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "naïve", "A-B", "x_y", "ÑU", "don't", "3.5"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 90))) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "One two", "a b", " "]
    while len(texts) < n:
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(3)]
        if rng.random() < 0.5:
            parts.insert(rng.randint(0, 3), rng.choice(passages))
        text = rng.choice([" ", "\n", "  ", " \n "]).join(parts)
        if rng.random() < 0.15 and texts[-1]:
            text = texts[-1]
        if rng.random() < 0.15 and texts[-1]:
            text = texts[-1] + " tail"
        texts.append(text)
    return texts


def frame(spark, texts):
    # a column that has the name of a result column must not disturb
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)


def test_words_are_runs_between_white_space():
    texts = ["a b", "", "b  Çc\n", None, "d"]
    words = words_of(texts_of(pa.array(texts)), SPACED)
    assert np.diff(words.bounds).tolist() == [2, 0, 2, 0, 1]
    assert words.hash[1] == words.hash[2] and len(set(words.hash.tolist())) == 4


def test_quality_counts_match_a_plain_loop(spark):
    texts = made_up_texts() + ["a b\na b\n\na b", "x # $ |\nx", "q " * 50]
    got = {r["doc_id"]: r for r in quality.quality_report(frame(spark, texts), quality.Model(np.zeros(2 * 2048), 1.0)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeat = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeat))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want, i
        assert row["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_quality_model_learns_from_labels(spark):
    # made-up rows: good ones use one set of words, bad ones another
    rng = random.Random(1)
    texts = [" ".join(rng.choices([f"{'good' if i % 3 else 'bad'}{k}" for k in range(50)], k=60)) for i in range(300)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(1, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(docs, quality.train_quality(docs, labels)).collect()}
    assert kept == {i for i in range(300) if i % 3}


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = made_up_texts(n=90)
    rows = simhash.near_duplicates(frame(spark, texts), 3, 2).collect()
    prints = [brute_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == dict(enumerate(prints))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    kept = simhash.keep_first(frame(spark, texts), 3, 2)
    assert {r["doc_id"] for r in kept.collect()} == set(group) and kept.columns == ["doc_id", "text", "n_words"]


def test_one_row_of_a_group_stays_when_ids_repeat_or_are_missing(spark):
    copy, other, third = "one two three four five", "six seven eight nine ten", "red green blue white black"
    docs = spark.createDataFrame([(7, copy), (7, copy), (None, copy), (None, other), (None, other), (7, third)], "doc_id long, text string").repartition(3)
    kept = simhash.keep_first(docs, 3, 2).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(copy, 7), (third, 7), (other, None)]


def test_all_fingerprints_within_the_distance_meet(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base]
    far = [b ^ 0b111 for b in base]
    signed = [x - 2**64 if x >> 63 else x for x in base + near + far]
    links = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 2)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    for i in range(40):
        if signed[i] != signed[40 + i]:
            assert found.get(signed[i], signed[i]) == found.get(signed[40 + i], signed[40 + i])
    with pytest.raises(ValueError):
        simhash.near_fingerprints(links, 3)


def test_components_of_a_long_path_a_hub_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9), (None, 3)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "x int, y int")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 560)} | {9: 8}
    assert components.connected_components(spark.createDataFrame([], "x int, y int")).count() == 0


def test_url_rules_and_aliases(spark):
    rule = url_rules.Rule
    rules = [rule("allow", "org"), rule("block", "example.org", "/es/"), rule("block", "com", "/de/"), rule("allow", "com", "/de/ok")]
    link = '<head><link href="{0}" rel="canonical"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url={0}">'
    # made-up pages: (url, html, expected rule, expected verdict)
    pages = [
        ("http://A.Example.org/es/1?x=/en", None, "example.org/es/", "block"), ("https://example.org/en/1", "", "org/", "allow"),
        ("http://notexample.com/de", "", None, "allow"), ("http://x.com/de/1", "", "com/de/", "block"),
        ("http://x.net/copy", link.format("https://www.x.com/de/1.html"), None, "block"),
        ("http://x.net/other", refresh.format("/copy"), None, "block"),
        ("http://y.net/both", link.format("http://x.com/de/2") + refresh.format("http://x.com/de/ok"), None, "allow"),
        ("http://x.com/de/2", "", "com/de/", "block"), ("http://x.com/de/ok", "", "com/de/ok", "allow"),
        (None, None, None, "allow"), ("no address", "", None, "allow"), ("http://", "", None, "allow"),
    ]
    table = spark.createDataFrame([(i, *p[:2], "v") for i, p in enumerate(pages)], "page_id long, url string, html string, verdict string")
    got = {r["page_id"]: r for r in url_rules.judge_pages(table, rules).collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(len(pages))] == [p[2:] for p in pages]
    assert (got[0]["host"], got[0]["path"], got[9]["host"], got[11]["path"]) == ("a.example.org", "/es/1", "", "")


def test_relative_targets_reach_the_page_they_name(spark):
    rules = [url_rules.Rule("block", "com", "/de/")]
    link = '<link rel="canonical" href="{0}">'
    # made-up pages: (url, html, expected verdict)
    pages = [
        ("http://x.com/en/a", link.format("../de/1"), "block"), ("http://x.com/en/b.html", link.format("a.html"), "block"),
        ("http://x.com/en/c", link.format("./deep/../../../de/1"), "block"), ("http://x.com", link.format("de/1"), "block"),
        ("http://x.com/en/d", '<base href="/de/">' + link.format("1"), "block"), ("http://x.com/en/e", link.format("?to=http://x.com/de/1"), "allow"),
        ("http://x.com/en/f", link.format("mailto:de/1"), "allow"), ("http://x.com/en/g", link.format("de/1"), "allow"), (None, link.format("de/1"), "allow"),
        ("http://x.com/de/1", "", "block"),
    ]
    table = spark.createDataFrame([(i, *p[:2]) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_pages(table, rules).collect()}
    assert [got[i] for i in range(len(pages))] == [p[2] for p in pages]


def test_the_query_of_an_address_names_another_page(spark):
    rules = [url_rules.Rule("block", "com", "/de/")]
    link = '<link rel="canonical" href="{0}">'
    # made-up pages: (url, html, expected verdict)
    pages = [("http://x.net/show?id=1", link.format("http://x.com/de/1"), "block"), ("http://x.net/show?id=2", "", "allow"),
             ("http://www.x.net/show?id=1#top", "", "block"), ("http://x.net/show?", "", "block"),  # the same as the next, which links to id=1
             ("http://x.net/show", link.format("?id=1"), "block"), ("http://x.com/de/1", "", "block")]
    table = spark.createDataFrame([(i, *p[:2]) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_pages(table.union(table), rules).collect()}
    assert [got[i] for i in range(len(pages))] == [p[2] for p in pages]


def test_random_links_pass_verdicts_as_a_graph_search_does(spark):
    rng = random.Random(6)
    hosts = ["a.com", "b.org", "c.net", "d.net"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['de', 'fr', 'en'])}/{i}{rng.choice(['', '?p=1', '?p=2'])}" for i in range(150)]
    links = [rng.choice(urls) if rng.random() < 0.5 else None for _ in urls]
    rules = [url_rules.Rule("block", "com", "/de/"), url_rules.Rule("allow", "org")]
    table = spark.createDataFrame([(i, u, to and f'<link rel="canonical" href="{to}">') for i, (u, to) in enumerate(zip(urls, links))],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_pages(table, rules).collect()}
    near = {u: set() for u in urls}
    for u, to in zip(urls, links):
        if to:
            near[u].add(to)
            near[to].add(u)
    own = {u: "allow" if ".org/" in u else "block" if ".com/de/" in u else None for u in urls}
    for i, url in enumerate(urls):
        seen, todo = {url}, [url]
        while todo:
            more = near[todo.pop()] - seen
            seen |= more
            todo += more
        said = {own[u] for u in seen}
        assert got[i] == (own[url] or ("block" if "block" in said and "allow" not in said else "allow"))
    assert "block" in {got[i] for i, u in enumerate(urls) if own[u] is None}


def overlap_by_loop(texts, items, length=10):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = cut(text)
        for k in range(max(1, len(words) - length + 1) if words else 0):
            windows.setdefault(tuple(words[k:k + length]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        out.append((len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("per_pass", [500_000, 200])
def test_benchmark_phrases_match_a_plain_loop(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "PHRASES_PER_PASS", per_pass)
    texts = made_up_texts(5)
    words = [t.split() for t in texts if t and len(t.split()) > 40]
    items = [("i1", " ".join(words[3][5:30])), ("i2", "(" + " ".join(words[8][:12]).upper() + ")"), ("i10", "One TWO"), ("e", ""), ("n", None),
             ("i1", " ".join(words[12][3:16])), ("far", "never seen words " * 5)]
    table = spark.createDataFrame(items + [(None, "one")], "item_id string, text string")
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.find_phrases(docs, table, 10).collect()}
    want = overlap_by_loop(texts, items)
    assert got == dict(enumerate(want)) and sum(w[1] > 0 for w in want) > 5
    assert {r["doc_id"] for r in decontaminate.keep_clean(docs, table, 10).collect()} == {i for i, w in enumerate(want) if not w[1]}


def test_proximity_matches_allow_moved_words(spark):
    docs = frame(spark, ["a b c d e f", "a b x c d e f", "f e d c b a"])
    items = spark.createDataFrame([("i", "a b c d e f")], "item_id string, text string")
    got = {r["doc_id"]: (r["n_hit"], r["n_near"] > 0) for r in decontaminate.find_phrases(docs, items, 10, slack=1).collect()}
    assert got == {0: (6, False), 1: (0, True), 2: (0, False)}


def near_by_loop(text, item, slack, length):
    """Runs of starts at which every word of a phrase is at most ``slack`` places off."""
    words, item = text.split(), item.split()
    places = set()
    for k in range(len(item) - length + 1):
        phrase = item[k:k + length]
        fits = [s for s in range(-slack, len(words) + slack)
                if all(w in words[max(0, s + i - slack):max(0, s + i + slack + 1)] for i, w in enumerate(phrase))]
        exact = {s for s in fits if s >= 0 and words[s:s + length] == phrase}
        for s in fits:
            run = [s]
            while run[-1] + 1 in fits:
                run.append(run[-1] + 1)
            if s - 1 not in fits and not exact & set(run):
                places.add(s)
    return len(places)


@pytest.mark.parametrize("per_pass", [500_000, 5])
def test_proximity_matches_reach_the_edges_of_a_text(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "PHRASES_PER_PASS", per_pass)
    rng = random.Random(5)
    item = "a b c d e f g h i j k l"
    texts = ["b a c d e f g h i j", "a b c d e f g h j i", item, "c d e f g h i j k l", "a b c d e"]
    for _ in range(60):
        words = item.split()
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(len(words) - 1)
            words[i], words[i + 1] = words[i + 1], words[i]
        texts.append(" ".join(rng.choices("abxyz", k=rng.randint(0, 3)) + words + rng.choices("klxyz", k=rng.randint(0, 3))))
    items = spark.createDataFrame([("i", item), ("copy", item), ("far", "never seen words")], "item_id string, text string")
    alone = decontaminate.find_phrases(frame(spark, texts[:1]), items, 10, slack=2).first()
    assert alone["n_near"] > 0
    got = {r["doc_id"]: r["n_near"] for r in decontaminate.find_phrases(frame(spark, texts), items, 10, slack=2).collect()}
    assert got == {i: near_by_loop(t, item, 2, 10) for i, t in enumerate(texts)}


@pytest.mark.parametrize("per_pass", [500_000, 5])
def test_rows_with_repeated_or_no_id_are_judged_one_by_one(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "PHRASES_PER_PASS", per_pass)
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "clean"), (None, "x a b c"), (None, "clean too"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c"), ("j", "d e f"), ("k", "never seen words")], "item_id string, text string")
    rows = decontaminate.find_phrases(docs, items, 3).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], [tuple(s) for s in r["spans"]]) for r in rows) == [
        (0, 2, 0, []), (0, 4, 3, [(1, 4)]), (1, 1, 0, []), (1, 6, 6, [(0, 6)]), (2, 0, 0, [])]
    kept = decontaminate.keep_clean(docs, items, 3)
    assert sorted(r["text"] or "" for r in kept.collect()) == ["", "clean", "clean too"] and kept.columns == docs.columns


def best_fit(lengths, size):
    """Number of sequences by best fit decreasing, piece by piece."""
    gaps = []
    for x in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= x), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((size if fit is None else fit) - x)
    return len(gaps)


def test_packing_is_a_gapless_round_trip(spark):
    texts = made_up_texts(8) + ["word " * 900, "x" * 3000, "a  b\n\n c   d \n", "été    naïve\r\n ok", "it's 12,5   x"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = 256
    rows = packing.pack_documents(frame(spark, texts), tokenizer_file(), size, 2).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert [p["start"] for p in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p["length"] for p in pieces) == len(ids) and all(p["length"] == size for p in pieces[1:])
        assert all(zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in pieces), i
    for members in by_sequence.values():
        members.sort(key=lambda r: r["offset"])
        assert [m["offset"] for m in members] == [sum(q["length"] for q in members[:k]) for k in range(len(members))]
        assert sum(m["length"] for m in members) <= size
    assert len(by_sequence) <= best_fit([p["length"] for p in rows], size)
    assert packing.pack_documents(frame(spark, texts).where("false"), tokenizer_file(), size, 2).count() == 0


def test_plan_uses_every_piece_once_and_fills_exactly():
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 101, 5000), minlength=101)
    counts[37] += 2000
    plan = packing.plan_sequences(counts, 100)
    used = np.zeros_like(counts)
    for lengths, times in plan:
        assert sum(lengths) <= 100 and times > 0
        for x in lengths:
            used[x] += times
    assert (used == counts).all()
    exact = [len(lengths) for lengths, _ in plan if sum(lengths) == 100]
    assert {2, 3} <= set(exact)
    assert sum(times for _, times in plan) <= best_fit(np.repeat(np.arange(101), counts).tolist(), 100)
    smooth = np.bincount(rng.integers(1, 101, 20000) // 2 + 1, minlength=101)
    assert sum(times for _, times in packing.plan_sequences(smooth, 100)) <= int((smooth * np.arange(101)).sum()) / 100 + 2


def test_license_places_and_labels(spark):
    # made-up licence lines
    texts = [
        None, "", "no words of this kind", "Released under the MIT License.", "x MIT  license, mit-LICENSE\nApache License", "submit license",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "mit license mit license é mit licenses",
        "SPDX-License-Identifier: BSD-3-Clause", "GNU Lesser General Public License v2.1 and the Mozilla Public License", "ÉMIT license",
    ]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()}
        first = [k for k, _ in places]
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(places), min(first, default=None), max(first, default=None)), i
        assert row["base_labels"] == ",".join(sorted({label for _, label in places})) and 0 <= row["score"] <= 1
    assert [got[i]["labels"] for i in (2, 3, 4, 6, 7, 9, 10)] == [
        "", "MIT,mit", "Apache-2.0,MIT,apache,mit", "GPL-3.0,gpl", "CC-BY-NC-4.0", "BSD-3-Clause", "LGPL-2.1,MPL-2.0,gpl"]
    assert len(licenses.signatures()) > 200


def spellings(expression):
    """All strings that an expression of groups, alternatives, sets and ``?`` matches."""
    def alternatives(at):
        out, branch = [], [""]
        while at < len(expression) and expression[at] != ")":
            if expression[at] == "|":
                out, branch, at = out + branch, [""], at + 1
                continue
            if expression[at] == "(":
                part, at = alternatives(at + 1)
            elif expression[at] == "[":
                close = expression.index("]", at)
                part, at = [c for c in map(chr, range(128)) if re.match(expression[at:close + 1], c)], close
            else:
                part = [expression[at]]
            at += 1
            if expression[at:at + 1] == "?":
                part, at = [*part, ""], at + 1
            branch = [head + tail for head in branch for tail in part]
        return out + branch, at

    return alternatives(0)[0]


def test_every_spelling_of_a_license_passes_the_filters_before_its_rule():
    lost = []
    for label, keyword, names in licenses.LICENSES:
        for name in names:
            for text in spellings(name):
                assert re.fullmatch(name, text)
                if f" {keyword} " not in f" {text} " or not re.search(licenses.GATE, " " + text):
                    lost.append((label, text))
    assert not lost


def test_joined_license_names_are_labelled(spark):
    # made-up licence lines
    texts = ["Licensed under AGPLv3", "under AGPL3 terms", "0BSD", "Beerware", "beer-ware license", "MulanPSL-2.0", "GNU General Public Licensev2"]
    got = {r["doc_id"]: (r["labels"], r["score"] > 0) for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [
        (label, True) for label in ("AGPL-3.0", "AGPL-3.0", "0BSD", "Beerware", "Beerware", "MulanPSL-2.0", "GPL-2.0")]


def test_labels_take_the_version_from_the_text(spark):
    # made-up licence lines
    want = {
        "Licensed under LGPLv3": "LGPL-3.0", "LGPLv2.1": "LGPL-2.1", "GPL2": "GPL-2.0", "under MPLv2": "MPL-2.0", "Apache2 license": "Apache-2.0",
        "CC BY 3.0": "CC-BY-3.0", "Attribution-ShareAlike 3.0": "CC-BY-SA-3.0", "Free Documentation License version 1.2": "GFDL-1.2",
        "Licensed under GPL-3.0": "GPL-3.0", "GPL version 2 or any later version": "GPL-2.0", "GPL": "GPL", "CC BY-NC-SA 2.5": "CC-BY-NC-SA-2.5",
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "CC-BY-NC-ND-3.0", "MPL 1.1": "MPL-1.1",
        "Apache License, Version 2.0": "Apache-2.0,apache",
    }
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(frame(spark, list(want))).collect()}
    assert {text: got[i] for i, text in enumerate(want)} == want


def removed_by_loop(texts, window):
    """Texts as lists of words or bytes: which places lie in a window of an earlier text."""
    first = {}
    for i, text in enumerate(texts):
        for k in range(len(text) - window + 1):
            first.setdefault(tuple(text[k:k + window]), i)
    out = []
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - window + 1):
            if first[tuple(text[k:k + window])] < i:
                gone |= set(range(k, k + window))
        out.append(gone)
    return out


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_repeated_words_match_a_plain_loop(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring, "SHARD_BYTES", shard_bytes)
    texts = made_up_texts(6)
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    gone = removed_by_loop(split, 50)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in substring.repeated_words(frame(spark, texts), 50).collect()}
    want = {i: (len(w), len(g), " ".join(x for k, x in enumerate(w) if k not in g))
            for i, (w, g) in enumerate(zip(split, gone))}
    assert got == want and sum(map(len, gone)) > 500
    assert substring.repeated_words(frame(spark, texts).where("false"), 50).count() == 0


@pytest.mark.parametrize("data", [b"", b"a", b"banana" * 7, b"\x00\x00\x00a\x00\x00", bytes(range(256)) * 3, b"abc" * 40 + b"x" + b"abc" * 40])
def test_suffix_arrays_sort_all_suffixes(data):
    assert suffix.suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_repeated_strings_match_a_plain_loop(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix, "SHARD_BYTES", shard_bytes)
    texts = made_up_texts(7) + ["é" * 60, "xé" + "é" * 70, "ab" * 100, "b" + "ab" * 90 + "\x00"]
    data = [(t or "").encode() for t in texts]
    gone = removed_by_loop(data, 50)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in suffix.repeated_bytes(frame(spark, texts), 50).collect()}
    want = {i: (len(d), len(g), sum(k - 1 not in g for k in g), bytes(x for k, x in enumerate(d) if k not in g)) for i, (d, g) in enumerate(zip(data, gone))}
    assert got == want and sum(map(len, gone)) > 2000
    whole = suffix.without_repeats(frame(spark, texts), 50)
    assert {r["doc_id"]: r["text"] for r in whole.collect()} == {i: w[3].decode("utf-8", "ignore") if texts[i] is not None else None for i, w in want.items()}
    assert whole.columns == ["doc_id", "text", "n_words"] and suffix.without_repeats(whole.where("false"), 50).count() == 0


@pytest.mark.parametrize("clean", [substring.repeated_words, suffix.repeated_bytes])
def test_rows_without_an_id_come_last(spark, clean):
    passage, big = " ".join(f"w{i}" for i in range(60)), 2 ** 53
    rows = [(None, passage), (1, passage), (None, passage), (big + 1, passage + " x"), (big, "y " + passage), (None, None)]
    got = clean(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 50).collect()
    removed = sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in got)
    assert removed == [(0, False), (0, True), (0, True), (1, False), (big, True), (big + 1, True)]
