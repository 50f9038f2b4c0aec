import pytest

from tessellate.plans import outbreak as ob
from tests.oracle import assert_same, duck

QUERIES = [
    "outbreak_measure_retype", "country_daily_rows", "home_death_percentage",
    "home_infection_percentage", "location_peak_infection", "location_population_peak_infection",
    "daily_peak_infection", "peak_rows_by_count_or_rate", "location_peak_deaths",
    "rollup_peak_deaths", "continent_worst_country_deaths", "continent_top_country_rows",
    "global_case_death_totals", "global_death_percentage", "world_total_reconcile",
    "rollup_death_totals", "continent_case_totals", "negative_case_corrections",
    "rollup_distinct_population", "rollup_death_rate_of_peaks", "cumulative_vaccinations",
    "vaccination_coverage_table", "vaccination_coverage_view", "home_coverage_whole_percent", "coverage_milestones",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    df = getattr(ob, name)(spark, base)
    assert_same(df, base, getattr(ob, name.upper() + "_SQL"))


def test_output_types(spark, sf001):
    df = ob.vaccination_coverage_table(spark, sf001)
    types = dict(df.dtypes)
    assert types["population"] == "decimal(18,0)"
    assert types["cumulative_vaccinations"] == "decimal(18,0)"
    assert dict(ob.country_daily_rows(spark, sf001).dtypes)["total_deaths"] == "bigint"


def test_quarantine_reports_bad_texts(spark, odd):
    q = ob.death_text_quarantine(ob._cases(spark, odd)).toPandas()
    want = duck(odd, """
        SELECT count(*) AS n FROM outbreak_daily, (VALUES ('total_deaths'), ('new_deaths')) c(col)
        WHERE (CASE c.col WHEN 'total_deaths' THEN total_deaths ELSE new_deaths END) IS NOT NULL
          AND trim(CASE c.col WHEN 'total_deaths' THEN total_deaths ELSE new_deaths END) <> ''
          AND NOT regexp_full_match(trim(CASE c.col WHEN 'total_deaths' THEN total_deaths
                                                     ELSE new_deaths END), '-?[0-9]+')""")
    assert len(q) == int(want["n"][0])
    assert set(q["column"]) <= {"total_deaths", "new_deaths"}


def test_parse_edge_rows(spark):
    from tessellate.functions import parse_whole_number
    rows = [(" 12 ",), ("-3",), ("12.0",), ("n/a",), ("",), (None,), ("+4",), ("12\n",), ("99999999999999999999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(parse_whole_number("t")).collect()]
    assert got == [12, -3, None, None, None, None, None, None, None]


def test_a_later_run_leaves_earlier_results_readable(spark, sf001):
    table = ob.vaccination_coverage_table(spark, sf001)
    n = table.count()
    ob.home_coverage_whole_percent(spark, sf001).count()
    assert table.count() == n


def test_a_later_session_reads_the_view_by_name(spark, sf001):
    ob.vaccination_coverage_view(spark, sf001)
    later = spark.newSession()
    later.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(later.table(ob.COVERAGE_VIEW), sf001, ob.VACCINATION_COVERAGE_VIEW_SQL)
