"""Benchmark passages in training documents, found with a positional index. The index
is stored once, by blocks of documents; every test phrase visits all blocks and intersects the postings of its terms, moved by their places, from the rarest on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.llm.components import ROW_KEY, stored, with_row_key
from tessellate.llm.text import ALNUM, Words, covered, ranges, text_blocks, texts_of, words_of

#: Test phrases that one pass over the index looks for; more make further passes.
PHRASES_PER_PASS = 500_000
#: Candidate places that an intersection holds at once.
CANDIDATES = 4_000_000


@dataclass
class Phrases:
    """Phrases of one length: a row of term hashes each, and the item they are from."""

    terms: np.ndarray
    item: np.ndarray


def phrases_of(words: Words, length: int) -> list[Phrases]:
    """Every run of ``length`` words of each text; a shorter text with words is one run."""
    size = np.diff(words.bounds)
    out = []
    for n in np.unique(np.minimum(size[size > 0], length)):
        first = np.flatnonzero(np.minimum(size, length)[words.doc] == n)
        first = first[first + n <= words.bounds[words.doc[first] + 1]]
        out.append(Phrases(words.hash[first[:, None] + np.arange(n)], words.doc[first]))
    return out


def postings_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct terms of a block, how often each occurs, and the places of the
    words, term by term."""
    places = np.argsort(words.hash, kind="stable")
    terms, count = np.unique(words.hash, return_counts=True)
    return terms, count, places


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (``ROW_KEY, doc_id, text``), stored: a row for
    each block of documents, with their keys, numbers of words and postings."""
    def run(batches):
        for batch, texts in text_blocks(batches):
            words = words_of(texts, ALNUM, lower=True)
            terms, count, places = postings_of(words)
            packed = [x.astype(kind).tobytes() for x, kind in ((terms, "<u8"), (count, "<u4"), (places, "<u4"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(ROW_KEY).to_pylist()], pa.list_(pa.int64())), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(words.bounds)], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in packed)],
                ["keys", "doc_ids", "sizes", "terms", "counts", "places"])

    return stored(docs.select(ROW_KEY, F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "keys array<long>, doc_ids array<long>, sizes array<long>, terms binary, counts binary, places binary"), "positional-index")


class PositionalIndex:
    """Postings of the ``wanted`` terms in a block of documents, whose words end at
    ``ends``: for each term the places of its words."""

    def __init__(self, terms: np.ndarray, count: np.ndarray, places: np.ndarray, ends: np.ndarray, wanted: np.ndarray):
        self.ends, self.total = ends, len(places) + 1
        first = np.cumsum(count) - count
        at = np.searchsorted(terms, wanted).clip(max=max(0, len(terms) - 1))
        known = terms[at] == wanted if len(terms) else np.zeros(len(wanted), bool)
        size = np.zeros(len(wanted), np.int64)
        size[known] = count[at[known]]
        self.bounds = np.append(0, np.cumsum(size))
        self.places = places[ranges(first[at[known]], first[at[known]] + size[known])]
        self.keys = np.repeat(np.arange(len(wanted)), size) * np.int64(self.total) + self.places

    def find(self, phrases: Phrases, slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, document and start of each match: all terms stand in the document, each
        at most ``slack`` words off its place in a phrase that begins at the start. With
        slack the start may lie before the document."""
        count = self.bounds[phrases.terms + 1] - self.bounds[phrases.terms]
        rarest = count.min(axis=1, initial=1 << 60)
        phrase = np.flatnonzero(rarest > 0)
        # phrases are taken in runs whose candidates fit in memory
        runs = np.cumsum(rarest[phrase] * (2 * slack + 1)) // CANDIDATES
        found = [self._intersect(phrases.terms, count, phrase[runs == run], slack) for run in np.unique(runs)]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def _intersect(self, term, count, phrase, slack) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(count[phrase], axis=1, kind="stable")
        lead = order[:, 0]
        first = self.bounds[term[phrase, lead]]
        each = count[phrase, lead]
        place = self.places[ranges(first, first + each)]
        row, doc = np.repeat(np.arange(len(phrase)), each), np.searchsorted(self.ends, place, "right")
        start = place - np.repeat(lead, each)
        if slack:
            moved = np.column_stack([np.repeat(x, 2 * slack + 1) for x in (row, doc, start)])
            moved[:, 2] += np.tile(np.arange(-slack, slack + 1), len(start))
            row, doc, start = np.unique(moved, axis=0).T
        for k in range(1, term.shape[1]):
            offset = order[row, k]
            base = term[phrase[row], offset] * np.int64(self.total)
            low = np.maximum(start + offset - slack, np.where(doc > 0, self.ends[doc - 1], 0))
            high = np.minimum(start + offset + slack, self.ends[doc] - 1)
            near = np.searchsorted(self.keys, base + low)
            there = (near < len(self.keys)) & (low <= high)
            there[there] = self.keys[near[there]] <= (base + high)[there]
            row, doc, start = row[there], doc[there], start[there]
        return phrase[row], doc, start


def moved_matches(loose: tuple, exact: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Document and first start of each run of neighbouring starts at which a phrase
    matches with slack; runs that hold an exact match of the phrase are left out."""
    rows = np.column_stack([np.concatenate(pair) for pair in zip(loose, exact, strict=True)])
    is_exact = np.arange(len(rows)) >= len(loose[0])
    order = np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))
    rows, is_exact = rows[order], is_exact[order]
    step = np.diff(rows, axis=0)
    begin = np.flatnonzero(np.append(True, (step[:, :2] != 0).any(axis=1) | (step[:, 2] > 1))[:len(rows)])
    begin = begin[~np.logical_or.reduceat(is_exact, begin)] if len(begin) else begin
    return rows[begin, 1], rows[begin, 2]


def _search(index: DataFrame, names: list[str], phrases: list[Phrases], slack: int) -> DataFrame:
    wanted = np.unique(np.concatenate([p.terms.ravel() for p in phrases])) if phrases else np.zeros(0, np.uint64)
    phrases = [Phrases(np.searchsorted(wanted, p.terms), p.item) for p in phrases]

    def search(block: dict) -> pa.RecordBatch:
        sizes = np.array(block["sizes"], np.int64)
        ends, n = np.cumsum(sizes), len(sizes)
        begins = ends - sizes
        terms, count, places = (np.frombuffer(block[name], kind) for name, kind in (("terms", "<u8"), ("counts", "<u4"), ("places", "<u4")))
        postings = PositionalIndex(terms, count.astype(np.int64), places.astype(np.int64), ends, wanted)
        hit, near, items = np.zeros(len(places), bool), [set() for _ in range(n)], [set() for _ in range(n)]
        for group in phrases:
            exact = postings.find(group)
            phrase, doc, start = exact
            hit |= covered(len(hit), start, group.terms.shape[1])
            for d, item in np.unique(np.column_stack([doc, group.item[phrase]]), axis=0):
                items[d].add(names[item])
            if slack:
                for d, at in zip(*moved_matches(postings.find(group, slack), exact), strict=True):
                    near[d].add(int(at - begins[d]))
        # a run of hit words is cut where a document ends
        fresh = np.zeros(len(hit) + 1, bool)
        fresh[begins] = fresh[-1] = True
        before, after = np.append(False, hit), np.append(hit, False)
        begin, end = np.flatnonzero(after & (~before | fresh)), np.flatnonzero(before & (~after | fresh))
        spans = [[] for _ in range(n)]
        for d, b, e in zip(np.searchsorted(ends, begin, "right"), begin, end, strict=True):
            spans[d].append({"start": int(b - begins[d]), "end": int(e - begins[d])})
        return pa.RecordBatch.from_arrays(
            [pa.array(block["keys"], pa.int64()), pa.array(block["doc_ids"], pa.int64()), pa.array(sizes),
             pa.array([sorted(x) for x in near], pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            [ROW_KEY, "doc_id", "n_words", "near", "items", "spans"])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield search(batch.slice(i, 1).to_pylist()[0])

    return index.mapInArrow(
        run, f"{ROW_KEY} long, doc_id long, n_words long, near array<long>, items array<string>, spans array<struct<start:long,end:long>>")


def _joined(spans: Column) -> Column:
    """Sorted spans, with those that overlap or touch made one."""
    def step(done, s):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(last["end"] >= s["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:long,end:long>>"), step)


def _overlaps(docs: DataFrame, items: DataFrame, length: int, slack: int) -> DataFrame:
    """:func:`find_phrases` for rows with a ``ROW_KEY``, which the result keeps."""
    known = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // (4 * PHRASES_PER_PASS)))
    index, out = build_index(docs), None
    for part in range(passes):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        phrases = phrases_of(words_of(texts_of(rows["text"]), ALNUM, lower=True), length)
        found = _search(index, rows["item_id"].to_pylist(), phrases, slack)
        out = found if out is None else out.union(found)
    if passes > 1:
        merged = lambda name: F.flatten(F.collect_list(name))
        out = out.groupBy(ROW_KEY).agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_distinct(merged("near")).alias("near"),
            F.array_sort(F.array_distinct(merged("items"))).alias("items"), merged("spans").alias("spans")).withColumn("spans", _joined(F.col("spans")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select(ROW_KEY, "doc_id", "n_words", F.size("near").cast("long").alias("n_near"), "items", "spans", n_hit.alias("n_hit"))


def find_phrases(docs: DataFrame, items: DataFrame, length: int, slack: int = 0) -> DataFrame:
    """For every row of documents (``doc_id, text``) what it shares with the test items
    (``item_id, text``), in words of lower-cased letters and digits:

    ``n_words``; ``spans``, the runs of words inside exact matches of ``length``
    consecutive item words; ``n_hit``, their words; ``items``, the sorted ids of items
    with such a match; ``n_near``, the places where proximity matches begin, whose words
    may each stand ``slack`` words off. Null and empty texts have no words, items without
    an id are ignored, and items of fewer words count as one phrase."""
    return _overlaps(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), items, length, slack).drop(ROW_KEY)


def keep_clean(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """The rows without any exact match, whatever their ``doc_id``."""
    keyed = with_row_key(docs)
    return keyed.join(_overlaps(keyed, items, length, 0).where("n_hit > 0"), ROW_KEY, "left_anti").select(docs.columns)
