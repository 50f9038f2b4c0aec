"""URL filtering by allow and block rules, extended to aliases of a page: addresses that
redirects, canonical links or plain spelling variants connect get one decision."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.llm.components import connected_components, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
#: A canonical link, a redirect and the base of relative addresses in the head of a page; the address is taken from the tag.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, and paths that start
    with ``path``. An empty host fits nothing."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in
    lower case; empty for a null or an address without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def query_of(url: Column) -> Column:
    """The question mark and what follows it up to a hash; empty without any."""
    return F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, null if none does; of
    equally long ones an allow rule wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_key(url: Column) -> Column:
    """One spelling for the usual variants of an address: without scheme, ``www.`` or
    ``m.``, fragment, a final ``.html`` of the path and its final slashes. The query stays,
    since it may choose the page. Null without a host."""
    host = F.regexp_replace(host_of(url), r"\A(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"(\.html?)?/*\z", ""),
                                         F.regexp_replace(query_of(url), r"\A\?\z", "")))


def _in_tag(html: Column, pattern: str, hint: str) -> Column:
    return F.when(F.contains(F.lower(html), F.lit(hint)), F.nullif(F.regexp_extract(html, pattern, 1), F.lit("")))


def resolve(target: Column, page: Column) -> Column:
    """The address that ``target`` means on a page, without its fragment: a whole address, or
    one relative to the page's scheme, host, folder or own path."""
    site, path = F.concat(F.lit("http://"), host_of(page)), path_of(page)
    folder = F.concat(site, F.regexp_replace(path, r"[^/]*\z", ""))
    whole = F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(
        F.rlike(target, F.lit(r"\A[A-Za-z][A-Za-z0-9+.-]*:")), target).when(
        target.startswith("/"), F.concat(site, target)).when(
        target.startswith("?"), F.concat(site, path, target)).when(
        target.startswith("#"), F.concat(site, path, query_of(page))).otherwise(
        F.concat(F.when(path == "", F.concat(site, F.lit("/"))).otherwise(folder), target))
    # "." stays in its folder and ".." leaves it, but never the host
    steps = F.aggregate(F.split(path_of(whole), "/"), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when(host_of(whole) != "", F.concat(F.lit("http://"), host_of(whole), F.array_join(steps, "/"), query_of(whole)))


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, alias_group`` for every row of ``pages``
    (``page_id, url, html``).

    A page under a rule gets the rule's verdict. Any other page is blocked if an alias
    is blocked and none is allowed, else allowed. Pages without an address are allowed.
    Repeated pages are judged alike, and an empty table gives no rows."""
    url, html = F.col("url"), F.col("html")
    tags = pages.select("page_id", "url", _in_tag(html, BASE, "<base").alias("base"), _in_tag(html, CANONICAL, "canonical").alias("canonical"),
                        _in_tag(html, REDIRECT, "http-equiv").alias("redirect"))
    linked = tags.withColumn("base", F.coalesce(resolve(F.col("base"), url), url))
    rows = stored(linked.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_key(url).alias("key"),
        F.array_compact(F.array(*[address_key(resolve(F.col(tag), F.col("base"))) for tag in ("canonical", "redirect")])).alias("to"),
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)), "page-links")
    near = connected_components(rows.select("key", F.explode("to").alias("other")))
    grouped = rows.join(near, rows["key"] == near["node"], "left").withColumn("alias_group", F.coalesce("component", "key"))
    said = grouped.where("found is not null").groupBy("alias_group").agg(
        (F.bool_or(F.col("found.verdict") == "block") & ~F.bool_or(F.col("found.verdict") == "allow")).alias("blocked"))
    return grouped.join(said, "alias_group", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "alias_group")
