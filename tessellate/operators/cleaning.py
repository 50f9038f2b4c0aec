"""Record-cleaning transforms: date conversion, imputation from sibling records,
positional address splits and code recoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.functions import split_first, split_from_right


def standardize_date(df: DataFrame, col: str, out: str) -> DataFrame:
    """Calendar date of a timestamp column, time of day dropped, no zone shift."""
    return df.withColumn(out, F.to_date(F.col(col)))


def sibling_pairs(df: DataFrame, key: str, id_col: str, col: str) -> DataFrame:
    """Each row with a NULL ``col`` paired with every other row of the same ``key``
    and the value it would take. Only the rows needing a value are on the probing
    side, and a hot key is split across tasks by adaptive skew-join handling."""
    a = df.where(F.col(col).isNull() & F.col(key).isNotNull()).select(
        F.col(id_col).alias(f"a_{id_col}"), F.col(key), F.col(col).alias(f"a_{col}"))
    b = df.where(F.col(key).isNotNull()).select(
        F.col(id_col).alias(f"b_{id_col}"), F.col(key), F.col(col).alias(f"b_{col}"))
    pairs = a.join(b, on=key, how="inner").where(F.col(f"a_{id_col}") != F.col(f"b_{id_col}"))
    return pairs.select(f"a_{id_col}", f"b_{id_col}", key, f"a_{col}", f"b_{col}",
                        F.coalesce(F.col(f"a_{col}"), F.col(f"b_{col}")).alias(f"fill_{col.split('_')[-1]}"))


def fill_from_siblings(df: DataFrame, key: str, col: str, flag: str | None = None) -> DataFrame:
    """Replace a NULL ``col`` by the smallest non-NULL value among rows with the same
    ``key``; rows without a donor, or with a NULL key, keep NULL. The row count is
    unchanged.

    Donor values are one per key after a partial aggregate, and only rows that need a
    value are joined to them, so neither a hot key nor the rows that already hold a
    value cause a large shuffle.
    """
    missing = F.col(col).isNull()
    donors = (df.where(~missing & F.col(key).isNotNull())
                .groupBy(key).agg(F.min(col).alias("_donor")))
    holes = df.where(missing)
    filled = (holes.join(donors, on=key, how="left")
                   .withColumn(col, F.col("_donor")))
    if flag:
        filled = filled.withColumn(flag, F.col("_donor").isNotNull())
    filled = filled.drop("_donor")
    kept = df.where(~missing)
    if flag:
        kept = kept.withColumn(flag, F.lit(False))
    return kept.unionByName(filled.select(*kept.columns))


def split_at_first(df: DataFrame, col: str, into: tuple[str, str]) -> DataFrame:
    """Text before and after the first comma, untrimmed; no comma gives the whole
    text and NULL."""
    before, after = split_first(col)
    return df.withColumns({into[0]: before, into[1]: after})


def split_parts_from_right(df: DataFrame, col: str, into: tuple[str, ...], dots_split: bool = True) -> DataFrame:
    """Parts counted from the right after turning commas into periods; ``into`` names
    the 1st, 2nd, ... part from the right."""
    parts = split_from_right(col, len(into), dots_split=dots_split)
    return df.withColumns(dict(zip(into, parts)))


def update_columns(df: DataFrame, values: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Set several columns at once. Every value sees the row as it was before, so two columns can
    swap. Rows for which ``where`` is false or NULL keep what they had; a column that is new is NULL there."""
    if where is not None:
        values = {name: F.when(where, value).otherwise(F.col(name) if name in df.columns else F.lit(None))
                  for name, value in values.items()}
    return df.withColumns(values)


def recode(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Exact-text recoding; values not in ``mapping`` (and NULL) pass unchanged."""
    expr = F.col(col)
    chain = None
    for old, new in mapping.items():
        chain = (F.when(F.col(col) == F.lit(old), F.lit(new)) if chain is None
                 else chain.when(F.col(col) == F.lit(old), F.lit(new)))
    return df.withColumn(col, chain.otherwise(expr) if chain is not None else expr)
