"""Grouped, windowed and set operators over DataFrames.

Every function takes column names, returns a new DataFrame and leaves physical
choices to the optimizer. Aggregates run as partial (map-side) plus final
aggregates, so hot keys are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def dedupe_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.
    Runs as a hash aggregate, so copies are merged before the shuffle."""
    return df.dropDuplicates(_cols(keys))


def detail_rows(df: DataFrame, marker: str = "continent") -> DataFrame:
    """Rows whose marker column is set (country rows of a panel)."""
    return df.where(F.col(marker).isNotNull())


def rollup_rows(df: DataFrame, marker: str = "continent", key: str = "location",
                exclude: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregated rows (marker NULL), minus the ``exclude`` keys. With an
    exclusion list a NULL key is dropped too, as ``NOT IN`` does."""
    out = df.where(F.col(marker).isNull())
    if exclude:
        out = out.where(F.col(key).isNotNull() & ~F.col(key).isin(list(exclude)))
    return out


def group_peak(df: DataFrame, keys, value: str, alias: str) -> DataFrame:
    """Maximum of ``value`` per group, NULLs ignored."""
    return df.groupBy(*_cols(keys)).agg(F.max(value).alias(alias))


def running_total(df: DataFrame, key, order: str, value: str, alias: str,
                  unique_order: bool = True) -> DataFrame:
    """Cumulative sum of ``value`` per key in ``order``; NULLs add nothing and the
    total stays NULL until the first value. With ``unique_order`` (one row per key and
    order value) a row frame is used; otherwise tied rows share the range total."""
    w = Window.partitionBy(*_cols(key)).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if unique_order \
        else w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(alias, F.sum(value).over(w))


def top_per_group(df: DataFrame, keys, order: Column | str) -> DataFrame:
    """Rows of rank 1 in each group for a descending order, NULL lowest, ties kept.
    A group whose values are all NULL returns every row. Spark plans this as a
    window group limit, so only rank-1 candidates reach the final window."""
    order = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*_cols(keys)).orderBy(order.desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_by_any(df: DataFrame, keys, orders: Sequence[Column | str]) -> DataFrame:
    """Rows ranking first (descending, NULL lowest, ties shared) on any of
    ``orders`` within their group."""
    cond = None
    out = df
    for i, o in enumerate(orders):
        o = F.col(o) if isinstance(o, str) else o
        w = Window.partitionBy(*_cols(keys)).orderBy(o.desc_nulls_last())
        out = out.withColumn(f"_rank{i}", F.rank().over(w))
        c = F.col(f"_rank{i}") == 1
        cond = c if cond is None else (cond | c)
    return out.where(cond).drop(*[f"_rank{i}" for i in range(len(orders))])


def _with_group_value(df: DataFrame, keys, agg: Column, alias: str) -> DataFrame:
    """Adds one aggregate per group to every row: a partial aggregate (one row per
    group) joined back on the keys, NULL keys forming their own group as in a window
    partition. Unlike a window, no task has to hold a whole group."""
    keys = _cols(keys)
    per_group = df.groupBy(*keys).agg(agg.alias(alias))
    renamed = per_group.select(*[F.col(k).alias(f"_g_{k}") for k in keys], alias)
    cond = [df[k].eqNullSafe(renamed[f"_g_{k}"]) for k in keys]
    return df.join(renamed, cond, "inner").drop(*[f"_g_{k}" for k in keys])


def rows_at_group_max(df: DataFrame, keys, value: str, alias: str | None = None) -> DataFrame:
    """Rows whose ``value`` equals the group's maximum; a group of NULLs gives none."""
    alias = alias or f"max_{value}"
    return _with_group_value(df, keys, F.max(value), alias).where(F.col(value) == F.col(alias))


def group_max_semi_join(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows matching a per-group maximum table on key and value. NULL keys or values
    never match. The maximum table is a partial aggregate, one row per group."""
    peaks = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias(value)))
    return df.join(peaks, on=[key, value], how="left_semi")


def share_of_group(df: DataFrame, keys, value: str, total_alias: str, ratio_alias: str) -> DataFrame:
    """``value`` over the group sum as a fraction, with the sum beside it."""
    out = _with_group_value(df, keys, F.sum(value), total_alias)
    return out.withColumn(ratio_alias, F.try_divide(F.col(value).cast("double"), F.col(total_alias).cast("double")))


def value_counts(df: DataFrame, col: str, alias: str, count_nulls: bool = True) -> DataFrame:
    """Frequency table; ``count_nulls=False`` counts non-NULL values, so the NULL
    group reports 0."""
    agg = F.count(F.lit(1)) if count_nulls else F.count(col)
    return df.groupBy(col).agg(agg.alias(alias))


def repeated_values(df: DataFrame, cols, alias: str = "n_rows") -> DataFrame:
    """Groups (NULL included) with more than one row."""
    return df.groupBy(*_cols(cols)).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) > 1)


def distinct_rows(df: DataFrame, cols) -> DataFrame:
    return df.select(*_cols(cols)).distinct()


def keep_first_of_group(df: DataFrame, keys, order: str) -> DataFrame:
    """One row per group of rows equal on ``keys`` (NULLs equal): the row with the
    smallest ``order`` value, which must be unique. The smallest value per group is a
    partial aggregate, so even a group holding a large share of the table is reduced
    before the shuffle; the rows are then selected by a semi-join on ``order``."""
    firsts = df.groupBy(*_cols(keys)).agg(F.min(order).alias("_first"))
    return df.join(firsts.select(F.col("_first").alias(order)), on=order, how="left_semi")


def later_rows_of_group(df: DataFrame, keys, order: str, alias: str = "row_num") -> DataFrame:
    """Rows after the first of each group of rows equal on ``keys`` (NULLs equal),
    with their 1-based position by ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(order)
    return df.withColumn(alias, F.row_number().over(w)).where(F.col(alias) > 1)


def stack_runs(frames: dict[str, DataFrame], label: str = "run") -> DataFrame:
    """Append per-run results with a run label column, duplicates kept."""
    out = None
    for name, frame in frames.items():
        f = frame.withColumn(label, F.lit(name))
        out = f if out is None else out.unionByName(f)
    return out


def spread_groups(df: DataFrame, keys, n_groups: int, per_core: int = 4) -> DataFrame:
    """Range-partition ``df`` on ``keys`` before compute-heavy per-group work (a
    pandas function per group): one partition per group, up to ``per_core`` times
    the cluster's parallelism. The later ``groupBy`` on the same keys reuses this
    partitioning, and adaptive execution does not merge an explicit partition
    count, so groups whose input is small but whose work is large still run in
    parallel, without paying task overhead per tiny group.

    Ranges are cut by a sample. With one range per group some cut falls into a
    neighbour, and two groups share a task; three ranges per group leave a cut in
    every group, and ranges without rows are not made."""
    cap = per_core * df.sparkSession.sparkContext.defaultParallelism
    n = max(1, min(3 * int(n_groups), cap))
    return df.repartitionByRange(n, *_cols(keys))


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """At least ``min_partitions`` (default: the cluster's parallelism) partitions
    for compute-heavy per-batch work over a small input; larger inputs keep their
    partitioning."""
    sc = df.sparkSession.sparkContext
    want = min_partitions or sc.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
