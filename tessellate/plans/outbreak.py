"""Epidemic panel reports over ``outbreak_daily`` and ``vaccination_daily``.

The case panel holds one report per location and day. Rows whose ``continent`` is
NULL are roll-ups (World, continents, other aggregates) reported independently of
the countries. Death and dose counts arrive as text and are parsed strictly; a
repeated report (an exact copy) counts once wherever sums or rankings could see it.

Rows per location are bounded by the number of reported days once copies are
merged, so windows partitioned by location stay small however many locations the
panel holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.functions import parse_whole_number, percent, safe_divide
from tessellate.functions.text import unparsable_text
from tessellate.operators import catalog
from tessellate.operators import relational as rel
from tessellate.session import output_path
from tessellate.sources import scan_table

HOME_LOCATION = "Dungidarka"
PANEL_KEY = ["location", "report_date"]

# Roll-up groups left out of the per-group death totals.
EXCLUDED_ROLLUPS = ("World", "European Union", "International")


def _cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "outbreak_daily")


def _doses(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "vaccination_daily")


def retype_deaths(df: DataFrame) -> DataFrame:
    """Death counts from text to ``bigint``; text that does not parse becomes NULL."""
    return df.withColumns({"total_deaths": parse_whole_number("total_deaths"),
                           "new_deaths": parse_whole_number("new_deaths")})


def death_text_quarantine(df: DataFrame) -> DataFrame:
    """Non-empty death texts that do not parse: location, report_date, column, text."""
    parts = [df.where(unparsable_text(c)).select("location", "report_date",
                                                 F.lit(c).alias("column"), F.col(c).alias("text"))
             for c in ("total_deaths", "new_deaths")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- case panel

def retyped_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case panel with death counts as integers; every input row kept."""
    return retype_deaths(_cases(spark, base_dir)).select(
        "location", "continent", "report_date", "population", "total_cases", "new_cases",
        "total_deaths", "new_deaths")


def outbreak_measure_retype(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the retyping job, which also writes the quarantine, and return the panel."""
    return spark.read.parquet(outbreak_retype_job(spark, base_dir)["panel"])


def outbreak_retype_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict:
    """Write the retyped panel and the quarantine of unparsable death texts; return
    the output paths and the number of quarantined values."""
    out_dir = out_dir or output_path(spark, "outbreak_retyped", fresh=True)
    cases = _cases(spark, base_dir)
    death_text_quarantine(cases).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    retyped_panel(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/panel")
    n_bad = spark.read.parquet(f"{out_dir}/quarantine").count()
    return {"panel": f"{out_dir}/panel", "quarantine": f"{out_dir}/quarantine", "n_quarantined": n_bad}


def country_daily_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country rows, one per location and day, with the measures later reports use."""
    df = rel.detail_rows(_cases(spark, base_dir))
    return rel.dedupe_copies(df, PANEL_KEY).select(
        "location", "report_date", "population", "total_cases", "new_cases",
        parse_whole_number("total_deaths").alias("total_deaths"))


def home_death_percentage(spark: SparkSession, base_dir: str, location: str = HOME_LOCATION) -> DataFrame:
    """Daily deaths per case, in percent, for one country."""
    df = rel.detail_rows(_cases(spark, base_dir)).where(F.col("location") == location)
    df = rel.dedupe_copies(df, PANEL_KEY)
    deaths = parse_whole_number("total_deaths")
    return df.select("location", "report_date", deaths.alias("total_deaths"), "total_cases",
                     percent(deaths, "total_cases", 2).alias("death_percentage"))


def home_infection_percentage(spark: SparkSession, base_dir: str, location: str = HOME_LOCATION) -> DataFrame:
    """Daily share of one country's population infected so far, in percent."""
    df = rel.detail_rows(_cases(spark, base_dir)).where(F.col("location") == location)
    df = rel.dedupe_copies(df, PANEL_KEY)
    return df.select("location", "report_date",
                     percent("total_cases", "population", 2).alias("population_infected_percentage"))


def location_peak_infection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak case count and peak rounded infection rate per location, roll-ups included."""
    df = _cases(spark, base_dir)
    return df.groupBy("location").agg(
        F.max("total_cases").alias("highest_infection_count"),
        F.max(percent("total_cases", "population", 2)).alias("highest_infection_rate"))


def location_population_peak_infection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak case count and peak unrounded infection percent per location and population."""
    df = _cases(spark, base_dir)
    return df.groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection_count"),
        (F.max(safe_divide("total_cases", "population")) * F.lit(100.0)).alias("percent_population_infected"))


def daily_peak_infection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case count and infection percent per location, population and day."""
    df = _cases(spark, base_dir)
    return df.groupBy("location", "population", "report_date").agg(
        F.max("total_cases").alias("highest_infection_count"),
        (F.max(safe_divide("total_cases", "population")) * F.lit(100.0)).alias("percent_population_infected"))


def peak_rows_by_count_or_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a location reached its top case count or its top rounded rate."""
    df = rel.dedupe_copies(_cases(spark, base_dir), PANEL_KEY).select(
        "location", "report_date", F.col("total_cases").alias("infection_count"),
        percent("total_cases", "population", 2).alias("infection_rate"))
    return rel.top_by_any(df, "location", ["infection_count", "infection_rate"])


def location_peak_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak cumulative death count per country."""
    df = rel.detail_rows(_cases(spark, base_dir)).select(
        "location", parse_whole_number("total_deaths").alias("total_deaths"))
    return rel.group_peak(df, "location", "total_deaths", "death_count")


def rollup_peak_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak cumulative death count per roll-up group."""
    df = rel.rollup_rows(_cases(spark, base_dir)).select(
        "location", parse_whole_number("total_deaths").alias("total_deaths"))
    return rel.group_peak(df, "location", "total_deaths", "death_count")


def continent_worst_country_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent, the peak death count of its worst single country (not a total)."""
    df = rel.detail_rows(_cases(spark, base_dir)).select(
        "continent", parse_whole_number("total_deaths").alias("total_deaths"))
    return rel.group_peak(df, "continent", "total_deaths", "death_count")


def continent_top_country_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country rows holding their continent's highest death count, ties kept."""
    df = rel.dedupe_copies(rel.detail_rows(_cases(spark, base_dir)), PANEL_KEY).select(
        "continent", "location", "report_date",
        parse_whole_number("total_deaths").alias("death_count"))
    return rel.top_per_group(df, "continent", "death_count")


def _country_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    df = rel.dedupe_copies(rel.detail_rows(_cases(spark, base_dir)), PANEL_KEY)
    return df.agg(F.sum("new_cases").alias("total_cases"),
                  F.sum(parse_whole_number("new_deaths")).alias("total_deaths"))


def global_case_death_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global sums of daily new cases and deaths over country rows."""
    return _country_sums(spark, base_dir)


def global_death_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global deaths as a percentage of global cases, unrounded."""
    return _country_sums(spark, base_dir).withColumn(
        "death_percentage", percent("total_deaths", "total_cases", None))


def world_total_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three versions of the global totals side by side, in one pass over the panel."""
    df = rel.dedupe_copies(_cases(spark, base_dir), PANEL_KEY)
    country = F.col("continent").isNotNull()
    world = F.col("location") == F.lit("World")
    new_deaths = parse_whole_number("new_deaths")
    total_deaths = parse_whole_number("total_deaths")
    return df.agg(
        F.sum(F.when(country, F.col("new_cases"))).alias("country_new_cases"),
        F.sum(F.when(country, new_deaths)).alias("country_new_deaths"),
        F.sum(F.when(world, F.col("new_cases"))).alias("world_new_cases"),
        F.sum(F.when(world, new_deaths)).alias("world_new_deaths"),
        F.max(F.when(world, F.col("total_cases"))).alias("world_peak_total_cases"),
        F.max(F.when(world, total_deaths)).alias("world_peak_total_deaths"))


def rollup_death_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths per roll-up group from daily values, without the global groups."""
    df = rel.rollup_rows(_cases(spark, base_dir), exclude=EXCLUDED_ROLLUPS)
    df = rel.dedupe_copies(df, PANEL_KEY)
    return df.groupBy("location").agg(F.sum(parse_whole_number("new_deaths")).alias("total_death_count"))


def continent_case_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per continent from its countries' daily values."""
    df = rel.dedupe_copies(rel.detail_rows(_cases(spark, base_dir)), PANEL_KEY)
    return df.groupBy("continent").agg(F.sum("new_cases").alias("total_case"))


def negative_case_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of downward case revisions per country."""
    df = rel.detail_rows(_cases(spark, base_dir)).where(F.col("new_cases") < 0)
    df = rel.dedupe_copies(df, PANEL_KEY)
    return df.groupBy("location").agg((-F.sum("new_cases")).alias("total_corrected_case"))


def rollup_distinct_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct population figures reported per roll-up group."""
    df = rel.rollup_rows(_cases(spark, base_dir)).where(F.col("population").isNotNull())
    return rel.distinct_rows(df, ["location", "population"])


def rollup_death_rate_of_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak deaths over peak population per roll-up group, percent to 4 decimals."""
    df = rel.rollup_rows(_cases(spark, base_dir)).where(F.col("population").isNotNull())
    agg = df.groupBy("location").agg(
        F.max(parse_whole_number("total_deaths")).alias("total_deaths"),
        F.max("population").alias("total_population"))
    return agg.withColumn("death_rate", percent("total_deaths", "total_population", 4))


# ---------------------------------------------------------------- vaccinations

def dose_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccination reports, one per location and day, doses parsed to ``bigint``."""
    df = rel.dedupe_copies(_doses(spark, base_dir), PANEL_KEY)
    return df.select("continent", "location", "report_date",
                     parse_whole_number("new_vaccinations").alias("new_vaccinations"))


def cumulative_vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running dose total per location over its own reports."""
    return rel.running_total(dose_reports(spark, base_dir), "location", "report_date",
                             "new_vaccinations", "cumulative_vaccinations")


def _coverage_rows(spark: SparkSession, base_dir: str, measures=("population",)) -> DataFrame:
    """Doses joined to the case panel's ``measures`` on location and day, with running
    totals taken after the join; roll-ups kept."""
    doses = dose_reports(spark, base_dir)
    cases = rel.dedupe_copies(_cases(spark, base_dir).select("location", "report_date", *measures),
                              PANEL_KEY)
    joined = doses.join(cases, on=PANEL_KEY, how="inner")
    return rel.running_total(joined, "location", "report_date", "new_vaccinations",
                             "cumulative_vaccinations")


COVERAGE_TABLE, COVERAGE_VIEW = "vaccination_coverage_rows", "vaccination_coverage"
COVERAGE_COLUMNS = {"continent": "string", "location": "string", "report_date": "timestamp_ntz", "population": "decimal(18,0)",
                    "new_vaccinations": "decimal(18,0)", "cumulative_vaccinations": "decimal(18,0)"}


def build_coverage_table(spark: SparkSession, base_dir: str, table: str = COVERAGE_TABLE) -> dict:
    """The whole coverage job: store every joined row (roll-ups included) as the typed catalog
    table ``table``, and write the dose texts that do not parse, with their number of reports."""
    rejected = output_path(spark, "unparsable_doses", fresh=True)
    (_doses(spark, base_dir).where(unparsable_text("new_vaccinations"))
        .groupBy(F.col("new_vaccinations").alias("text")).agg(F.count(F.lit(1)).alias("n_reports"))
        .write.parquet(rejected))
    catalog.materialize(_coverage_rows(spark, base_dir).select(*COVERAGE_COLUMNS), table, COVERAGE_COLUMNS)
    n_bad = spark.read.parquet(rejected).agg(F.coalesce(F.sum("n_reports"), F.lit(0))).first()[0]
    return {"table": table, "unparsable": rejected, "n_unparsable_doses": n_bad}


def vaccination_coverage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the coverage job and return the stored table."""
    return spark.table(build_coverage_table(spark, base_dir)["table"])


def coverage_view_rows(spark: SparkSession, base_dir: str, measures=()) -> DataFrame:
    """Country rows with percent of population covered, and more ``measures`` of the case panel."""
    df = rel.detail_rows(_coverage_rows(spark, base_dir, ("population", *measures)))
    return df.select("continent", "location", "report_date", "population", "new_vaccinations",
                     "cumulative_vaccinations", *measures,
                     percent("cumulative_vaccinations", "population", 2).alias("coverage_percent"))


#: Countries of the stored coverage table; the percentage is rounded half away from zero.
COVERAGE_VIEW_QUERY = """
SELECT continent, location, report_date, CAST(population AS DOUBLE) AS population,
       CAST(new_vaccinations AS BIGINT) AS new_vaccinations, CAST(cumulative_vaccinations AS BIGINT) AS cumulative_vaccinations,
       sign(percent) * floor(abs(percent) * 100 + 0.5) / 100 AS coverage_percent
FROM (SELECT *, CAST(cumulative_vaccinations AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0) * 100 AS percent FROM {table})
WHERE continent IS NOT NULL"""


def vaccination_coverage_view(spark: SparkSession, base_dir: str, view: str = COVERAGE_VIEW) -> DataFrame:
    """Countries-only coverage with percent of population, stored as a view over the
    coverage table that later reports query by name."""
    table = build_coverage_table(spark, base_dir)["table"]
    return catalog.publish_view(spark, view, COVERAGE_VIEW_QUERY.format(table=table))


def home_coverage_whole_percent(spark: SparkSession, base_dir: str, location: str = HOME_LOCATION,
                                table: str | None = None) -> DataFrame:
    """One location's coverage from the stored table (built first, unless its name is given), rounded as a ratio then
    scaled, so it moves in whole percents."""
    df = spark.table(table or build_coverage_table(spark, base_dir)["table"]).where(F.col("location") == location)
    return df.select("location", "report_date", "population", "new_vaccinations",
                     "cumulative_vaccinations",
                     percent("cumulative_vaccinations", "population", 2, round_first=True)
                     .alias("coverage_whole_percent"))


MILESTONES = (50, 100, 150, 200)


def milestones_of(coverage: DataFrame, milestones=MILESTONES) -> DataFrame:
    """Per location and milestone (doses per 100 people): the days of the first dose and of
    reaching it, the days between them, and the location's position by those days."""
    day = F.to_date("report_date")
    reached = [F.struct(F.lit(m).alias("milestone"), F.min(F.when(F.col("coverage_percent") >= m, day)).alias("reached_on")) for m in milestones]
    per_place = coverage.groupBy("location").agg(F.min(F.when(F.col("cumulative_vaccinations") > 0, day)).alias("first_dose_on"),
                                                 F.array(*reached).alias("reached"))
    rows = per_place.select("location", "first_dose_on", F.inline("reached")).withColumn("days_needed", F.date_diff("reached_on", "first_dose_on"))
    order = Window.partitionBy("milestone").orderBy(F.col("days_needed").asc_nulls_last())
    return rows.select("location", "milestone", "first_dose_on", "reached_on", "days_needed",
                       F.when(F.col("days_needed").isNotNull(), F.rank().over(order)).alias("position"))


def coverage_milestones(spark: SparkSession, base_dir: str, view: str = COVERAGE_VIEW) -> DataFrame:
    """How fast countries vaccinated, read from the published coverage view by its name."""
    vaccination_coverage_view(spark, base_dir, view)
    return milestones_of(spark.table(view))


# ---------------------------------------------------------------- DuckDB statements
# The same results stated in SQL for DuckDB, over views named after the tables.


def _int_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS BIGINT) END")


def _round_sql(x: str, s: int) -> str:
    f = 10 ** s
    return f"(sign({x}) * floor(abs({x}) * {f} + 0.5) / {f})"


def _pct_sql(num: str, den: str, s: int) -> str:
    return _round_sql(f"(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) * 100)", s)


_CASES = "(SELECT DISTINCT * FROM outbreak_daily)"
_COUNTRIES = "(SELECT DISTINCT * FROM outbreak_daily WHERE continent IS NOT NULL)"

OUTBREAK_MEASURE_RETYPE_SQL = f"""
SELECT location, continent, report_date, population, total_cases, new_cases,
       {_int_sql('total_deaths')} AS total_deaths, {_int_sql('new_deaths')} AS new_deaths
FROM outbreak_daily"""

COUNTRY_DAILY_ROWS_SQL = f"""
SELECT location, report_date, population, total_cases, new_cases,
       {_int_sql('total_deaths')} AS total_deaths
FROM {_COUNTRIES}"""

HOME_DEATH_PERCENTAGE_SQL = f"""
SELECT location, report_date, {_int_sql('total_deaths')} AS total_deaths, total_cases,
       {_pct_sql(_int_sql('total_deaths'), 'total_cases', 2)} AS death_percentage
FROM {_COUNTRIES} WHERE location = '{HOME_LOCATION}'"""

HOME_INFECTION_PERCENTAGE_SQL = f"""
SELECT location, report_date,
       {_pct_sql('total_cases', 'population', 2)} AS population_infected_percentage
FROM {_COUNTRIES} WHERE location = '{HOME_LOCATION}'"""

LOCATION_PEAK_INFECTION_SQL = f"""
SELECT location, max(total_cases) AS highest_infection_count,
       max({_pct_sql('total_cases', 'population', 2)}) AS highest_infection_rate
FROM outbreak_daily GROUP BY location"""

LOCATION_POPULATION_PEAK_INFECTION_SQL = """
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(total_cases / nullif(population, 0)) * 100 AS percent_population_infected
FROM outbreak_daily GROUP BY location, population"""

DAILY_PEAK_INFECTION_SQL = """
SELECT location, population, report_date, max(total_cases) AS highest_infection_count,
       max(total_cases / nullif(population, 0)) * 100 AS percent_population_infected
FROM outbreak_daily GROUP BY location, population, report_date"""

PEAK_ROWS_BY_COUNT_OR_RATE_SQL = f"""
SELECT location, report_date, infection_count, infection_rate FROM (
  SELECT *, rank() OVER (PARTITION BY location ORDER BY infection_count DESC NULLS LAST) AS rc,
            rank() OVER (PARTITION BY location ORDER BY infection_rate DESC NULLS LAST) AS rr
  FROM (SELECT location, report_date, total_cases AS infection_count,
               {_pct_sql('total_cases', 'population', 2)} AS infection_rate FROM {_CASES}) t) r
WHERE rc = 1 OR rr = 1"""

LOCATION_PEAK_DEATHS_SQL = f"""
SELECT location, max({_int_sql('total_deaths')}) AS death_count
FROM outbreak_daily WHERE continent IS NOT NULL GROUP BY location"""

ROLLUP_PEAK_DEATHS_SQL = f"""
SELECT location, max({_int_sql('total_deaths')}) AS death_count
FROM outbreak_daily WHERE continent IS NULL GROUP BY location"""

CONTINENT_WORST_COUNTRY_DEATHS_SQL = f"""
SELECT continent, max({_int_sql('total_deaths')}) AS death_count
FROM outbreak_daily WHERE continent IS NOT NULL GROUP BY continent"""

CONTINENT_TOP_COUNTRY_ROWS_SQL = f"""
SELECT continent, location, report_date, death_count FROM (
  SELECT continent, location, report_date, death_count,
         rank() OVER (PARTITION BY continent ORDER BY death_count DESC NULLS LAST) AS rk
  FROM (SELECT continent, location, report_date, {_int_sql('total_deaths')} AS death_count
        FROM {_COUNTRIES}) t) r
WHERE rk = 1"""

GLOBAL_CASE_DEATH_TOTALS_SQL = f"""
SELECT sum(new_cases) AS total_cases, CAST(sum({_int_sql('new_deaths')}) AS BIGINT) AS total_deaths
FROM {_COUNTRIES}"""

GLOBAL_DEATH_PERCENTAGE_SQL = f"""
SELECT total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / nullif(total_cases, 0) * 100 AS death_percentage
FROM ({GLOBAL_CASE_DEATH_TOTALS_SQL}) t"""

WORLD_TOTAL_RECONCILE_SQL = f"""
SELECT sum(CASE WHEN continent IS NOT NULL THEN new_cases END) AS country_new_cases,
       CAST(sum(CASE WHEN continent IS NOT NULL THEN {_int_sql('new_deaths')} END) AS BIGINT) AS country_new_deaths,
       sum(CASE WHEN location = 'World' THEN new_cases END) AS world_new_cases,
       CAST(sum(CASE WHEN location = 'World' THEN {_int_sql('new_deaths')} END) AS BIGINT) AS world_new_deaths,
       max(CASE WHEN location = 'World' THEN total_cases END) AS world_peak_total_cases,
       max(CASE WHEN location = 'World' THEN {_int_sql('total_deaths')} END) AS world_peak_total_deaths
FROM {_CASES}"""

ROLLUP_DEATH_TOTALS_SQL = f"""
SELECT location, CAST(sum({_int_sql('new_deaths')}) AS BIGINT) AS total_death_count
FROM {_CASES}
WHERE continent IS NULL AND location NOT IN ('World', 'European Union', 'International')
GROUP BY location"""

CONTINENT_CASE_TOTALS_SQL = f"""
SELECT continent, sum(new_cases) AS total_case FROM {_COUNTRIES} GROUP BY continent"""

NEGATIVE_CASE_CORRECTIONS_SQL = f"""
SELECT location, -sum(new_cases) AS total_corrected_case
FROM {_COUNTRIES} WHERE new_cases < 0 GROUP BY location"""

ROLLUP_DISTINCT_POPULATION_SQL = """
SELECT DISTINCT location, population FROM outbreak_daily
WHERE continent IS NULL AND population IS NOT NULL"""

ROLLUP_DEATH_RATE_OF_PEAKS_SQL = f"""
SELECT location, total_deaths, total_population,
       {_pct_sql('total_deaths', 'total_population', 4)} AS death_rate
FROM (SELECT location, max({_int_sql('total_deaths')}) AS total_deaths,
             max(population) AS total_population
      FROM outbreak_daily WHERE continent IS NULL AND population IS NOT NULL
      GROUP BY location) t"""

_DOSES = f"""(SELECT continent, location, report_date,
        {_int_sql('new_vaccinations')} AS new_vaccinations
 FROM (SELECT DISTINCT * FROM vaccination_daily) d)"""

CUMULATIVE_VACCINATIONS_SQL = f"""
SELECT continent, location, report_date, new_vaccinations,
       CAST(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY report_date) AS BIGINT)
         AS cumulative_vaccinations
FROM {_DOSES} v"""

_COVERAGE = f"""(SELECT v.continent, v.location, v.report_date, c.population, v.new_vaccinations,
        CAST(sum(v.new_vaccinations) OVER (PARTITION BY v.location ORDER BY v.report_date) AS BIGINT)
          AS cumulative_vaccinations
 FROM {_DOSES} v
 JOIN (SELECT DISTINCT location, report_date, population FROM outbreak_daily) c
   ON v.location = c.location AND v.report_date = c.report_date)"""

VACCINATION_COVERAGE_TABLE_SQL = f"""
SELECT continent, location, report_date, CAST(population AS DECIMAL(18,0)) AS population,
       CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
       CAST(cumulative_vaccinations AS DECIMAL(18,0)) AS cumulative_vaccinations
FROM {_COVERAGE} t"""

VACCINATION_COVERAGE_VIEW_SQL = f"""
SELECT continent, location, report_date, population, new_vaccinations, cumulative_vaccinations,
       {_pct_sql('cumulative_vaccinations', 'population', 2)} AS coverage_percent
FROM {_COVERAGE} t WHERE continent IS NOT NULL"""

HOME_COVERAGE_WHOLE_PERCENT_SQL = f"""
SELECT location, report_date, population, new_vaccinations, cumulative_vaccinations,
       {_round_sql('(CAST(cumulative_vaccinations AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0))', 2)} * 100
         AS coverage_whole_percent
FROM ({VACCINATION_COVERAGE_TABLE_SQL}) t WHERE location = '{HOME_LOCATION}'"""

COVERAGE_MILESTONES_SQL = f"""
WITH v AS ({VACCINATION_COVERAGE_VIEW_SQL}), m AS (
  SELECT location, milestone, min(CAST(report_date AS DATE)) FILTER (cumulative_vaccinations > 0) AS first_dose_on,
         min(CAST(report_date AS DATE)) FILTER (coverage_percent >= milestone) AS reached_on
  FROM v, (VALUES (50), (100), (150), (200)) AS t(milestone) GROUP BY location, milestone
), d AS (SELECT *, reached_on - first_dose_on AS days_needed FROM m)
SELECT *, CASE WHEN days_needed IS NOT NULL
               THEN 1 + (SELECT count(*) FROM d o WHERE o.milestone = d.milestone AND o.days_needed < d.days_needed) END AS position
FROM d"""
