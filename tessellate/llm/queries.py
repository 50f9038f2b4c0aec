"""The text operators applied to the tables of a data folder, each as a function of
(spark, base folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm import (
    clusters, decontaminate, language, licenses, negatives, packing, quality, secrets, simhash, substring, suffix, toxicity, url_rules,
)
from tessellate.sources.tables import scan_table


def held_out() -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return licenses.scan_licenses(scan_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = scan_table(spark, base_dir, "documents")
    model = language.train_language(docs.where(~held_out()))
    return language.identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, labels = (scan_table(spark, base_dir, name) for name in ("documents", "labels"))
    return quality.quality_report(docs, quality.train_quality(docs, labels))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, labels = (scan_table(spark, base_dir, name) for name in ("documents", "labels"))
    model = toxicity.train_toxicity(docs, labels.where(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash groups of documents: three-word shingles, at most two differing bits."""
    groups = simhash.near_duplicates(scan_table(spark, base_dir, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


URL_RULES = [
    url_rules.Rule("allow", "org"), url_rules.Rule("block", "example.org", "/es/"), url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"), url_rules.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_rules.judge_pages(scan_table(spark, base_dir, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents against the benchmark items, by windows of ten words."""
    found = decontaminate.find_phrases(*(scan_table(spark, base_dir, name) for name in ("documents", "benchmark")), length=10, slack=2)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(scan_table(spark, base_dir, "documents"), tokenizer_file(), size=1024, end_id=2)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words inside 50-word windows that an earlier document has."""
    found = substring.repeated_words(scan_table(spark, base_dir, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes inside 50-byte strings that an earlier document has."""
    found = suffix.repeated_bytes(scan_table(spark, base_dir, "documents"), window=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. A seventh of the vectors first moves to the
    next label, which puts near rows under other labels."""
    rows = scan_table(spark, base_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty clusters of the 64-dimensional vectors after five rounds."""
    found = clusters.cluster_vectors(scan_table(spark, base_dir, "embeddings"), k=40, rounds=5, width=64, seed="2")
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in documents: how many of each known form, and the places of all."""
    found = secrets.scan_secrets(scan_table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != secrets.NOVEL)
    return found.select("doc_id", *[_number(kind) for kind in secrets.FORMS], F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
