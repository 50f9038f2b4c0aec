import datetime as dt

import pytest

from tessellate.plans import outbreak_reports as reports
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["outbreak_league_tables", "outbreak_panel_audit", "weekly_case_incidence",
                                  "death_rate_by_coverage"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(getattr(reports, name)(spark, base), base, getattr(reports, name.upper() + "_SQL"))


def test_leagues_come_in_order(spark, sf001):
    rows = [(r.league, r.position) for r in reports.outbreak_league_tables(spark, sf001).collect()]
    assert rows == sorted(rows) and {p for _, p in rows} >= {1}


def test_audit_and_weekly_sums_of_a_small_panel(spark, tmp_path):
    def day(n):
        return dt.datetime(2021, 1, n)

    cases = [("A", "X", day(1), 1000.0, 5.0, 5.0, "1", " "), ("A", "X", day(1), 1000.0, 5.0, 5.0, "1", " "),
             ("A", "X", day(3), 1000.0, 4.0, -1.0, "n/a", "1.0"), ("A", "X", day(9), 1000.0, None, 8.0, None, None)]
    spark.createDataFrame(cases, "location string, continent string, report_date timestamp_ntz, population double, "
                          "total_cases double, new_cases double, total_deaths string, new_deaths string") \
        .write.parquet(f"{tmp_path}/outbreak_daily.parquet")
    spark.createDataFrame([("A", "X", day(3), "1", "1")], "location string, continent string, "
                          "report_date timestamp_ntz, new_vaccinations string, total_vaccinations string") \
        .write.parquet(f"{tmp_path}/vaccination_daily.parquet")
    audit = reports.outbreak_panel_audit(spark, str(tmp_path)).first()
    assert audit[1:] == (dt.date(2021, 1, 1), dt.date(2021, 1, 9), 1, 6, 2, 2, 1, -8.0)
    weeks = {r.report_date.day: r[2:] for r in reports.weekly_case_incidence(spark, str(tmp_path)).collect()}
    assert weeks == {1: (5.0, 500.0, None), 3: (4.0, 400.0, None), 9: (7.0, 700.0, 1.4)}
