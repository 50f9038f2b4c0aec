"""Reports that build on the epidemic panel: league tables, an audit of the panel before
reporting, weekly incidence, and deaths per case by vaccination coverage.

Copies of a report count once. Windows hold the reported days of one location, or one row
per location, and stay small however large the panel's history of deliveries is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.functions import parse_whole_number
from tessellate.functions.text import unparsable_text
from tessellate.operators import relational as rel
from tessellate.plans import outbreak
from tessellate.plans.outbreak import PANEL_KEY
from tessellate.sources import scan_table


def outbreak_league_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations by infection rate, countries by deaths and roll-up groups by total deaths,
    in order. Equal values share a position; a missing value ranks last."""
    leagues = rel.stack_runs({
        "infection_rate": outbreak.location_peak_infection(spark, base_dir).select(
            "location", F.col("highest_infection_rate").alias("value")),
        "country_deaths": outbreak.location_peak_deaths(spark, base_dir).select(
            "location", F.col("death_count").cast("double").alias("value")),
        "rollup_deaths": outbreak.rollup_death_totals(spark, base_dir).select(
            "location", F.col("total_death_count").cast("double").alias("value")),
    }, "league")
    order = Window.partitionBy("league").orderBy(F.col("value").desc_nulls_last())
    return (leagues.select("league", F.rank().over(order).alias("position"), "location", "value")
            .orderBy("league", "position", "location"))


def outbreak_panel_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: repeated rows, missing days, days without a vaccination report, death
    counts that do not parse, falls of the cumulative case count, and the part of the last
    cumulative count that the daily counts do not explain."""
    cases = scan_table(spark, base_dir, "outbreak_daily")
    unreadable = sum(F.when(unparsable_text(c), 1).otherwise(0) for c in ("total_deaths", "new_deaths"))
    days = cases.groupBy(*PANEL_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.max("total_cases").alias("total_cases"),
        F.max("new_cases").alias("new_cases"), F.max(unreadable).alias("unreadable"))
    reported = (scan_table(spark, base_dir, "vaccination_daily").select(*PANEL_KEY).distinct()
                .withColumn("has_doses", F.lit(True)))
    earlier = Window.partitionBy("location").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(reported, PANEL_KEY, "left").withColumn(
        "before", F.last("total_cases", ignorenulls=True).over(earlier))
    day = F.to_date("report_date")
    latest = F.max_by("total_cases", F.when(F.col("total_cases").isNotNull(), F.col("report_date")))
    return days.groupBy("location").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        (F.date_diff(F.max(day), F.min(day)) + 1 - F.count_distinct(day)).alias("missing_days"),
        F.count_if(F.col("has_doses").isNull()).alias("unmatched_days"),
        F.sum("unreadable").alias("unreadable_counts"),
        F.count_if(F.col("total_cases") < F.col("before")).alias("total_drops"),
        (latest - F.sum("new_cases")).alias("unexplained_cases"))


def weekly_case_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases of the seven calendar days up to each report, per 100,000 people, and
    their ratio to the seven days before."""
    rows = rel.detail_rows(scan_table(spark, base_dir, "outbreak_daily")).select(
        *PANEL_KEY, "population", "new_cases")
    by_day = Window.partitionBy("location").orderBy("day")
    rows = rel.dedupe_copies(rows, PANEL_KEY).withColumn("day", F.unix_date(F.to_date("report_date"))).withColumns({
        "cases_7d": F.sum("new_cases").over(by_day.rangeBetween(-6, 0)),
        "before": F.sum("new_cases").over(by_day.rangeBetween(-13, -7))})
    return rows.select(
        *PANEL_KEY, "cases_7d",
        F.when(F.col("population") != 0, F.col("cases_7d") / F.col("population") * 100000).alias("incidence_100k"),
        F.when(F.col("before") > 0, F.col("cases_7d") / F.col("before")).alias("week_ratio"))


def death_rate_by_coverage(spark: SparkSession, base_dir: str, width: float = 20.0) -> DataFrame:
    """Deaths per case over all countries, by band of vaccination coverage ``width`` percent
    wide. A country counts as uncovered until its first dose."""
    rows = outbreak.coverage_view_rows(spark, base_dir, ("new_cases", "new_deaths")).where("population > 0")
    band = F.floor(F.coalesce("coverage_percent", F.lit(0.0)) / F.lit(float(width))) * F.lit(float(width))
    bands = rows.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_distinct("location").alias("n_locations"),
        F.sum("new_cases").alias("cases"), F.sum(parse_whole_number("new_deaths")).alias("deaths"))
    return bands.withColumn("death_percentage", F.when(F.col("cases") > 0, F.col("deaths") / F.col("cases") * 100))


# ---------------------------------------------------------------- DuckDB statements

OUTBREAK_LEAGUE_TABLES_SQL = f"""
WITH leagues AS (
  SELECT 'infection_rate' AS league, location, highest_infection_rate AS value
  FROM ({outbreak.LOCATION_PEAK_INFECTION_SQL})
  UNION ALL SELECT 'country_deaths', location, death_count FROM ({outbreak.LOCATION_PEAK_DEATHS_SQL})
  UNION ALL SELECT 'rollup_deaths', location, total_death_count FROM ({outbreak.ROLLUP_DEATH_TOTALS_SQL})
)
SELECT league, location, CAST(value AS DOUBLE) AS value,
       1 + (SELECT count(*) FROM leagues o WHERE o.league = l.league
              AND (o.value > l.value OR (l.value IS NULL AND o.value IS NOT NULL))) AS position
FROM leagues l"""

OUTBREAK_PANEL_AUDIT_SQL = f"""
WITH days AS (SELECT DISTINCT * FROM outbreak_daily),
parsed AS (
  SELECT *, (SELECT count(*) FROM (VALUES (total_deaths), (new_deaths)) t(v)
             WHERE trim(v) <> '' AND NOT regexp_full_match(trim(v), '-?[0-9]+')) AS bad,
         lag(total_cases IGNORE NULLS) OVER (PARTITION BY location ORDER BY report_date) AS before
  FROM days
)
SELECT location, CAST(min(report_date) AS DATE) AS first_day, CAST(max(report_date) AS DATE) AS last_day,
       (SELECT count(*) FROM outbreak_daily o WHERE o.location = p.location) - count(*) AS repeated_rows,
       date_diff('day', min(report_date), max(report_date)) + 1
         - count(DISTINCT CAST(report_date AS DATE)) AS missing_days,
       count(*) FILTER (WHERE (location, report_date) NOT IN
         (SELECT (location, report_date) FROM vaccination_daily)) AS unmatched_days,
       sum(bad) AS unreadable_counts, count(*) FILTER (WHERE total_cases < before) AS total_drops,
       arg_max(total_cases, report_date) FILTER (WHERE total_cases IS NOT NULL) - sum(new_cases) AS unexplained_cases
FROM parsed p GROUP BY location"""

WEEKLY_CASE_INCIDENCE_SQL = """
WITH days AS (SELECT DISTINCT * FROM outbreak_daily WHERE continent IS NOT NULL),
weeks AS (
  SELECT d.location, d.report_date, any_value(d.population) AS population,
         sum(e.new_cases) FILTER (WHERE date_diff('day', e.report_date, d.report_date) < 7) AS cases_7d,
         sum(e.new_cases) FILTER (WHERE date_diff('day', e.report_date, d.report_date) >= 7) AS before
  FROM days d JOIN days e ON e.location = d.location
   AND date_diff('day', e.report_date, d.report_date) BETWEEN 0 AND 13
  GROUP BY d.location, d.report_date
)
SELECT location, report_date, cases_7d, cases_7d / nullif(population, 0) * 100000 AS incidence_100k,
       CASE WHEN before > 0 THEN cases_7d / before END AS week_ratio
FROM weeks"""

DEATH_RATE_BY_COVERAGE_SQL = f"""
WITH bands AS (
  SELECT floor(coalesce(v.coverage_percent, 0) / 20) * 20 AS band_start, count(*) AS n_days,
         count(DISTINCT v.location) AS n_locations, sum(o.new_cases) AS cases, sum(o.new_deaths) AS deaths
  FROM ({outbreak.VACCINATION_COVERAGE_VIEW_SQL}) v
  JOIN (SELECT DISTINCT * FROM ({outbreak.OUTBREAK_MEASURE_RETYPE_SQL})) o
    ON o.location = v.location AND o.report_date = v.report_date
  WHERE v.population > 0 GROUP BY 1
)
SELECT *, CASE WHEN cases > 0 THEN deaths / cases * 100 END AS death_percentage FROM bands"""
