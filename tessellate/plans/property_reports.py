"""Market reports over property sales: suspicious prices, a monthly report per city and a
repeat-sales price index.

A parcel is one plot of land, so its sales are few; work per parcel stays small. Reports on
prices leave out the sales that ``parcel_sale_price_outliers`` lists.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.plans.property import PROPERTY_SALES_CLEANING_SQL, property_sales_cleaning
from tessellate.sources import scan_table

OUTLIER_SHARE = 0.01

# Entries that agree on these describe one sale, however often it was entered.
SALE_ENTRY = ["parcel_id", "sale_date", "sale_price", "legal_reference"]


def parcel_sale_price_outliers(spark: SparkSession, base_dir: str, share: float = OUTLIER_SHARE) -> DataFrame:
    """Sales priced below ``share`` of the median price of their parcel's other sales, each
    of which counts once. Every entry of such a sale is listed."""
    entries = scan_table(spark, base_dir, "parcel_sales").select("unique_id", *SALE_ENTRY)
    parcels = entries.select(*SALE_ENTRY).distinct().groupBy("parcel_id").agg(
        F.sort_array(F.collect_list("sale_price")).alias("prices"), (F.count(F.lit(1)) - 1).alias("other_sales"))
    own = F.array_position("prices", F.col("sale_price"))
    n_others = F.size("prices") - 1

    def other(k: Column) -> Column:
        """The k-th lowest price once the sale's own is taken out."""
        return F.get("prices", (k - 1 + F.when(k >= own, 1).otherwise(0)).cast("int"))

    median = (other(F.floor((n_others + 1) / 2)) + other(F.floor(n_others / 2) + 1)) / 2
    return (entries.join(parcels.where("other_sales > 0"), "parcel_id")
            .withColumn("other_median_price", median)
            .where(F.col("sale_price") < F.lit(float(share)) * F.col("other_median_price"))
            .select("unique_id", "parcel_id", "sale_date", "sale_price", "other_sales", "other_median_price"))


def market_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales at plausible prices."""
    suspicious = parcel_sale_price_outliers(spark, base_dir).select("unique_id")
    return property_sales_cleaning(spark, base_dir).join(suspicious, "unique_id", "left_anti")


def property_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of sales and median price per city and month, and the change of the median on
    the year before. The city follows the last comma of the address. The exact median keeps
    counts per distinct price, merged before the shuffle, so a large city is no burden."""
    address = F.col("property_address")
    city = F.when(F.contains(address, F.lit(",")), F.trim(F.substring_index(address, ",", -1)))
    months = (market_sales(spark, base_dir)
              .groupBy(city.alias("city"), F.trunc("sale_date", "month").alias("sale_month"))
              .agg(F.count(F.lit(1)).alias("n_sales"), F.median("sale_price").alias("median_price"))
              .withColumn("month", F.year("sale_month") * 12 + F.month("sale_month")))
    year_before = F.first("median_price").over(Window.partitionBy("city").orderBy("month").rangeBetween(-12, -12))
    return months.withColumn("before", year_before).select(
        "city", "sale_month", "n_sales", "median_price",
        F.when(F.col("before") != 0, (F.col("median_price") / F.col("before") - 1) * 100).alias("change_percent"))


def index_levels(pairs: list[tuple[int, int, int, float]], n: int) -> list[float | None]:
    """Least-squares log levels of periods 0..n-1 from (earlier, later, pairs, summed log
    growth); period 0 is at 0, and periods that no chain of pairs links to it have none."""
    weights, growth = np.zeros((n, n)), np.zeros(n)
    for a, b, count, total in pairs:
        if a != b:
            weights[a, b] += count
            weights[b, a] += count
            growth[a] -= total
            growth[b] += total
    linked = np.zeros(n, dtype=bool)
    linked[:1] = True
    while (more := linked | (weights[linked].sum(axis=0) > 0)).sum() > linked.sum():
        linked = more
    free = np.flatnonzero(linked)[1:]
    levels = np.where(linked, 0.0, np.nan)
    laplacian = np.diag(weights.sum(axis=1)) - weights
    levels[free] = np.linalg.solve(laplacian[np.ix_(free, free)], growth[free])
    return [None if np.isnan(v) else float(v) for v in levels]


def repeat_sales_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """House prices per quarter at constant quality, from parcels that sold more than once;
    the earliest quarter has 100. Spark reduces the pairs of successive sales to one row per
    pair of quarters, which the calendar bounds; the levels are solved from those."""
    sales = market_sales(spark, base_dir).where("sale_price > 0").select(
        "parcel_id", "sale_date", "unique_id", F.log("sale_price").alias("price"),
        F.to_date(F.date_trunc("quarter", "sale_date")).alias("quarter"))
    order = Window.partitionBy("parcel_id").orderBy("sale_date", "unique_id")
    pairs = sales.select(F.lag("quarter").over(order).alias("earlier"), F.col("quarter").alias("later"),
                         (F.col("price") - F.lag("price").over(order)).alias("growth"))
    moves = (pairs.where("earlier IS NOT NULL").groupBy("earlier", "later")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("growth").alias("growth")).collect())
    quarters = sorted({q for m in moves for q in (m.earlier, m.later)})
    place = {q: i for i, q in enumerate(quarters)}
    levels = index_levels([(place[m.earlier], place[m.later], m.n, m.growth) for m in moves], len(quarters))
    crossing = [sum(m.n for m in moves if (m.earlier == q) != (m.later == q)) for q in quarters]
    return spark.createDataFrame(
        [(q, None if b is None else float(100 * np.exp(b)), n) for q, b, n in zip(quarters, levels, crossing)],
        "quarter_start date, index_value double, n_pairs bigint")


# ---------------------------------------------------------------- DuckDB statements

PARCEL_SALE_PRICE_OUTLIERS_SQL = """
WITH sales AS (SELECT DISTINCT parcel_id, sale_date, sale_price, legal_reference FROM parcel_sales),
others AS (
  SELECT s.parcel_id, s.sale_date, s.sale_price, s.legal_reference, count(*) AS other_sales,
         median(o.sale_price) AS other_median_price
  FROM sales s JOIN sales o ON o.parcel_id = s.parcel_id
   AND (o.sale_date, o.sale_price, o.legal_reference) <> (s.sale_date, s.sale_price, s.legal_reference)
  GROUP BY ALL
)
SELECT unique_id, p.parcel_id, p.sale_date, p.sale_price, other_sales, other_median_price
FROM parcel_sales p JOIN others USING (parcel_id, sale_date, sale_price, legal_reference)
WHERE p.sale_price < 0.01 * other_median_price"""

PROPERTY_MARKET_REPORT_SQL = f"""
WITH months AS (
  SELECT CASE WHEN contains(property_address, ',') THEN trim(string_split(property_address, ',')[-1]) END AS city,
         CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS n_sales,
         median(sale_price) AS median_price
  FROM ({PROPERTY_SALES_CLEANING_SQL})
  WHERE unique_id NOT IN (SELECT unique_id FROM ({PARCEL_SALE_PRICE_OUTLIERS_SQL}))
  GROUP BY 1, 2
)
SELECT m.*, (m.median_price / nullif(b.median_price, 0) - 1) * 100 AS change_percent
FROM months m LEFT JOIN months b
  ON b.city IS NOT DISTINCT FROM m.city AND b.sale_month = m.sale_month - INTERVAL 1 YEAR"""
