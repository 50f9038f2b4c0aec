"""Regular update of the stored table of cleaned property sales.

A newer sale can change older rows: it may give its parcel's sales an address, make them
re-entered sales, or end that. So each run cleans all sales anew, compares the result with the
stored table and applies the difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import catalog
from tessellate.operators import relational as rel
from tessellate.plans.property import (CLEANED_COLUMNS, PROPERTY_SALES_CLEANING_SQL, SALE_IDENTITY,
                                       clean_property_sales)
from tessellate.session import output_path
from tessellate.sources import scan_table

CLEANED_TABLE = "cleaned_property_sales"
CUT = dt.datetime(2019, 1, 1)


def cleaned_sales(sales: DataFrame) -> DataFrame:
    """The cleaned sales, one per group of re-entered ones."""
    return rel.keep_first_of_group(clean_property_sales(sales), SALE_IDENTITY, "unique_id").select(*CLEANED_COLUMNS)


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows to insert, update or delete to turn ``old`` into ``new``, two tables with the same
    columns and one row per ``key``: the new row (the old one for a deletion), ``change`` and, for
    updates, the sorted names of ``changed_columns``. NULLs are equal to each other."""
    names = [c for c in new.columns if c != key]
    before, after = (df.select(key, F.struct(*names).alias(side)) for df, side in ((old, "before"), (new, "after")))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c))
                                        for c in sorted(names)]))
    change = (F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete")
              .when(F.size(differs) > 0, "update"))
    row = F.coalesce("after", "before")
    return (before.join(after, key, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select(key, "change", F.when(F.col("change") == "update", differs).alias("changed_columns"),
                    *[row[c].alias(c) for c in names]))


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``old`` after ``changes`` (see ``table_changes``)."""
    kept = old.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").select(*old.columns))


def update_stored_sales(sales: DataFrame, table: str = CLEANED_TABLE) -> DataFrame:
    """Bring the stored table of cleaned sales up to date with all ``sales`` recorded so far, and
    return the changes made. The first run inserts every row; one without changes leaves the table alone.
    If a run fails while it stores the new version, the next one makes up for it."""
    spark = sales.sparkSession
    new = cleaned_sales(sales)
    if not spark.catalog.tableExists(table):
        catalog.materialize(new.where(F.lit(False)), table, dict(new.dtypes))
    stored = spark.table(table)
    path = output_path(spark, f"{table}_changes", fresh=True)
    table_changes(stored, new, "unique_id").write.parquet(path)
    changes = spark.read.parquet(path)
    if not changes.isEmpty():
        catalog.materialize(apply_changes(stored, changes, "unique_id"), table, dict(new.dtypes))
    return changes


def property_sales_changes(spark: SparkSession, base_dir: str, cut: dt.datetime = CUT,
                           table: str = CLEANED_TABLE) -> DataFrame:
    """Rows of the stored cleaned table that change once the sales from ``cut`` on are recorded.
    The table is first built from the sales before, then updated."""
    sales = scan_table(spark, base_dir, "parcel_sales")
    earlier = sales.where(F.col("sale_date") < F.lit(cut.isoformat(" ")).cast("timestamp_ntz"))
    catalog.materialize(cleaned_sales(earlier), table, dict(cleaned_sales(earlier).dtypes))
    return update_stored_sales(sales, table)


# ---------------------------------------------------------------- DuckDB statements

_COMPARED = sorted(c for c in CLEANED_COLUMNS if c != "unique_id")
_DIFFERS = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)
_ROW = ", ".join(f"CASE WHEN n.unique_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _COMPARED)

PROPERTY_SALES_CHANGES_SQL = f"""
WITH earlier AS (SELECT * FROM parcel_sales WHERE sale_date < TIMESTAMP '{CUT}'),
o AS ({PROPERTY_SALES_CLEANING_SQL.replace("parcel_sales", "earlier")}),
n AS ({PROPERTY_SALES_CLEANING_SQL}),
met AS (
  SELECT coalesce(n.unique_id, o.unique_id) AS unique_id,
         CASE WHEN o.unique_id IS NULL THEN 'insert' WHEN n.unique_id IS NULL THEN 'delete' ELSE 'update' END AS change,
         list_filter([{_DIFFERS}], lambda c: c IS NOT NULL) AS differs, {_ROW}
  FROM o FULL JOIN n ON o.unique_id = n.unique_id
)
SELECT * EXCLUDE (differs), CASE WHEN change = 'update' THEN differs END AS changed_columns
FROM met WHERE change <> 'update' OR len(differs) > 0"""
