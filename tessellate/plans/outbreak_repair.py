"""The repaired case panel and the reports that need one without holes or falling totals.

The repair keeps one row per location and calendar day. A location's days are bounded by
the calendar, so windows over one location stay small however many reports it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.functions import safe_divide
from tessellate.operators import catalog
from tessellate.plans.outbreak import retyped_panel

REPAIRED_TABLE = "outbreak_repaired"
REPAIRED_COLUMNS = {"location": "string", "report_day": "date", "continent": "string", "population": "double",
                    "reported": "boolean", "total_cases": "double", "new_cases": "double",
                    "total_deaths": "bigint", "new_deaths": "bigint"}
TOTALS = {"total_cases": "new_cases", "total_deaths": "new_deaths"}

#: Longest delay, in days, between cases and the deaths that follow them.
MAX_LAG_DAYS = 42
#: Correlations this close count as equal.
TIE = 1e-9


def repair_panel(reports: DataFrame) -> DataFrame:
    """One row per location and calendar day from its first to its last report.

    A total is the smallest of the latest value known by that day and all values reported
    later, so it never falls; daily values are its steps. Reports without a date are left
    out. Days between two reports take over the first one's row, with no new cases or deaths.
    """
    latest = F.max_by(F.struct("continent", "population"), "report_date").alias("place")
    known = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("report_date"))).alias(c) for c in TOTALS]
    least = [F.min(c).alias(f"least_{c}") for c in TOTALS]
    days = (reports.where(F.col("report_date").isNotNull())
            .groupBy("location", F.to_date("report_date").alias("report_day")).agg(latest, *known, *least))

    in_order = Window.partitionBy("location").orderBy("report_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)

    def repaired(total: str) -> Column:
        now = F.last(total, ignorenulls=True).over(so_far)
        return F.when(now.isNotNull(), F.least(now, F.min(f"least_{total}").over(later)))

    days = days.select("location", "report_day", "place", *[repaired(c).alias(c) for c in TOTALS],
                       F.lead("report_day").over(in_order).alias("next_day"))
    steps = {new: F.col(total) - F.coalesce(F.lag(total).over(in_order), F.lit(0)) for total, new in TOTALS.items()}
    last_day = F.coalesce(F.date_sub("next_day", 1), F.col("report_day"))
    spread = days.withColumns(steps).withColumn("day", F.explode(F.sequence("report_day", last_day)))
    reported = F.col("day") == F.col("report_day")

    def daily(new: str) -> Column:
        return F.when(reported | F.col(new).isNull(), F.col(new)).otherwise(0).alias(new)

    return spread.select("location", F.col("day").alias("report_day"), "place.continent", "place.population",
                         reported.alias("reported"), "total_cases", daily("new_cases"), "total_deaths",
                         daily("new_deaths"))


def outbreak_panel_repair(spark: SparkSession, base_dir: str, table: str = REPAIRED_TABLE) -> DataFrame:
    """Store the repaired panel, roll-ups included, as the catalog table ``table`` and return it."""
    repaired = repair_panel(retyped_panel(spark, base_dir))
    return catalog.materialize(repaired.select(*REPAIRED_COLUMNS), table, REPAIRED_COLUMNS)


def lag_correlations(panel: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Per location of a repaired panel and ``lag_days``: how well a week's deaths follow the
    week of cases that many days earlier, the lag where they do so best, and deaths per case,
    in percent, at that delay.

    Every step works within a location, so the panel is shuffled once; each day is compared
    with its own earlier days, without a join.
    """
    in_order = Window.partitionBy("location").orderBy("report_day")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def in_a_week(total: str) -> Column:
        before = F.lag("report_day", 7).over(in_order)
        return F.when(before.isNotNull(), F.coalesce(F.col(total), F.lit(0))
                      - F.coalesce(F.lag(total, 7).over(in_order), F.lit(0))).cast("double")

    weeks = (panel.withColumns({"cases_7d": in_a_week("total_cases"), "deaths_7d": in_a_week("total_deaths"),
                                "is_last": F.lead("report_day").over(in_order).isNull(),
                                "home": F.last("continent").over(whole)})
             .where(F.col("home").isNotNull()))
    earlier = F.array(*[F.struct(F.lag("cases_7d", k).over(in_order).alias("x"),
                                 F.lag("total_cases", k).over(in_order).alias("cases")) for k in range(max_lag + 1)])
    pairs = (weeks.select("location", "is_last", "total_deaths", F.col("deaths_7d").alias("y"), earlier.alias("earlier"))
             .select("location", "is_last", "total_deaths", "y", F.posexplode("earlier").alias("lag_days", "e"))
             .select("location", "lag_days", F.when(F.col("is_last"), safe_divide("total_deaths", "e.cases") * 100).alias("rate"),
                     F.when(F.col("y").isNotNull(), F.col("e.x")).alias("x"),
                     F.when(F.col("e.x").isNotNull(), F.col("y")).alias("y")))
    sums = pairs.groupBy("location", "lag_days").agg(
        F.count("x").alias("n_pairs"), F.covar_pop("x", "y").alias("together"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"), F.max("rate").alias("death_percentage"))
    found = sums.withColumn("correlation", safe_divide("together", F.col("sx") * F.col("sy")))
    place = Window.partitionBy("location")
    near_best = F.col("correlation") >= F.max("correlation").over(place) - TIE
    return (found.withColumn("near_best", near_best)
            .withColumn("best_lag", F.min(F.when(F.col("near_best"), F.col("lag_days"))).over(place))
            .select("location", "lag_days", "n_pairs", "correlation",
                    F.coalesce(F.col("lag_days") == F.col("best_lag"), F.lit(False)).alias("is_best"), "death_percentage"))


def case_death_lag(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """How many days deaths trail cases in each country, from the stored repaired panel
    (built first, unless the name of a stored one is given)."""
    return lag_correlations(spark.table(table) if table else outbreak_panel_repair(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statements

_REPAIRED_CTE = """
WITH reports AS (
  SELECT DISTINCT location, CAST(report_date AS DATE) AS day, continent, population, total_cases,
         CASE WHEN regexp_full_match(trim(total_deaths), '-?[0-9]+') THEN TRY_CAST(trim(total_deaths) AS BIGINT) END AS total_deaths
  FROM outbreak_daily
), days AS (
  SELECT location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS report_day
  FROM reports GROUP BY location
), met AS (
  SELECT d.location, d.report_day, bool_or(r.day = d.report_day) AS reported,
         max(r.day) FILTER (r.day <= d.report_day) AS latest,
         least(arg_max(r.total_cases, r.day) FILTER (r.day <= d.report_day AND r.total_cases IS NOT NULL),
               min(r.total_cases) FILTER (r.day > d.report_day)) AS cases,
         count(r.total_cases) FILTER (r.day <= d.report_day) AS n_cases,
         least(arg_max(r.total_deaths, r.day) FILTER (r.day <= d.report_day AND r.total_deaths IS NOT NULL),
               min(r.total_deaths) FILTER (r.day > d.report_day)) AS deaths,
         count(r.total_deaths) FILTER (r.day <= d.report_day) AS n_deaths
  FROM days d JOIN reports r ON r.location IS NOT DISTINCT FROM d.location GROUP BY d.location, d.report_day
), totals AS (
  SELECT m.location, m.report_day, r.continent, r.population, m.reported,
         CASE WHEN n_cases > 0 THEN cases END AS total_cases, CASE WHEN n_deaths > 0 THEN deaths END AS total_deaths
  FROM met m JOIN reports r ON r.location IS NOT DISTINCT FROM m.location AND r.day = m.latest
), repaired AS (
  SELECT *, total_cases - coalesce(lag(total_cases) OVER w, 0) AS new_cases,
         total_deaths - coalesce(lag(total_deaths) OVER w, 0) AS new_deaths
  FROM totals WINDOW w AS (PARTITION BY location ORDER BY report_day)
)"""

OUTBREAK_PANEL_REPAIR_SQL = _REPAIRED_CTE + "\nSELECT * FROM repaired"

CASE_DEATH_LAG_SQL = _REPAIRED_CTE + f""", ends AS (
  SELECT location, max(report_day) AS last_day FROM repaired GROUP BY location
), places AS (
  SELECT r.location, r.report_day AS last_day, r.total_deaths AS last_deaths
  FROM repaired r JOIN ends e ON r.location = e.location AND r.report_day = e.last_day WHERE r.continent IS NOT NULL
), weeks AS (
  SELECT a.location, a.report_day, coalesce(a.total_cases, 0) - coalesce(b.total_cases, 0) AS cases_7d,
         coalesce(a.total_deaths, 0) - coalesce(b.total_deaths, 0) AS deaths_7d
  FROM repaired a JOIN repaired b ON a.location = b.location AND b.report_day = a.report_day - 7
), lags AS (
  SELECT p.*, CAST(k AS INTEGER) AS lag_days FROM places p, range({MAX_LAG_DAYS + 1}) AS r(k)
), found AS (
  SELECT l.location, l.lag_days, count(c.cases_7d) AS n_pairs,
         CASE WHEN min(c.cases_7d) < max(c.cases_7d)
               AND min(d.deaths_7d) FILTER (c.cases_7d IS NOT NULL) < max(d.deaths_7d) FILTER (c.cases_7d IS NOT NULL)
              THEN corr(d.deaths_7d, c.cases_7d) END AS correlation
  FROM lags l LEFT JOIN weeks d ON d.location = l.location
  LEFT JOIN weeks c ON c.location = d.location AND c.report_day = d.report_day - l.lag_days
  GROUP BY l.location, l.lag_days
)
SELECT f.location, f.lag_days, n_pairs, correlation,
       coalesce(f.lag_days = min(f.lag_days) FILTER (correlation >= best - {TIE}) OVER (PARTITION BY f.location), false) AS is_best,
       CAST(l.last_deaths AS DOUBLE) / nullif(r.total_cases, 0) * 100 AS death_percentage
FROM (SELECT *, max(correlation) OVER (PARTITION BY location) AS best FROM found) f
JOIN lags l USING (location, lag_days)
LEFT JOIN repaired r ON r.location = f.location AND r.report_day = l.last_day - f.lag_days"""
