import datetime as dt

import pytest

from tessellate.plans import outbreak_repair as repair
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["outbreak_panel_repair", "case_death_lag"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(getattr(repair, name)(spark, base), base, getattr(repair, name.upper() + "_SQL"), abs_=1e-7)


def test_totals_never_fall_and_daily_values_sum_to_them(spark, sf01):
    repair.outbreak_panel_repair(spark, sf01, table="repaired_for_laws")
    off = spark.sql("""SELECT location FROM repaired_for_laws GROUP BY location
                       HAVING min(new_cases) < 0 OR min(new_deaths) < 0
                           OR sum(new_cases) <> max_by(total_cases, report_day)
                           OR sum(new_deaths) <> max_by(total_deaths, report_day)
                           OR count(*) <> date_diff(max(report_day), min(report_day)) + 1""")
    assert off.count() == 0


def panel(spark, totals, start=dt.date(2021, 1, 1)):
    """A made-up repaired panel of one place with these (cases, deaths)."""
    rows = [("A", start + dt.timedelta(n), "X", float(c), d) for n, (c, d) in enumerate(totals)]
    return spark.createDataFrame(rows, "location string, report_day date, continent string, total_cases double, total_deaths long")


def test_finds_a_planted_delay(spark):
    cases = [n * n + 40 * (n % 11) * n for n in range(90)]
    deaths = [0] * 9 + cases[:-9]
    best = repair.lag_correlations(panel(spark, zip(cases, deaths))).where("is_best").collect()
    assert [r.lag_days for r in best] == [9]
    assert best[0].correlation == pytest.approx(1) and best[0].death_percentage == pytest.approx(100)


def test_a_short_or_constant_place_has_every_lag_and_no_best(spark):
    rows = repair.lag_correlations(panel(spark, [(5, 1)] * 12)).collect()
    assert sorted(r.lag_days for r in rows) == list(range(repair.MAX_LAG_DAYS + 1))
    assert {r.lag_days: r.n_pairs for r in rows}[0] == 5
    assert not any(r.is_best for r in rows) and all(r.correlation is None for r in rows)


def test_a_downward_revision_lowers_the_days_before_it(spark):
    day = [dt.datetime(2021, 1, n) for n in (1, 2, 4, 5)]
    rows = [("A", "X", day[0], 9.0, None, None), ("A", "X", day[1], 9.0, 10.0, 3), ("A", "X", day[2], 9.0, 7.0, None),
            ("A", "X", day[2], 9.0, 7.0, None), ("A", None, day[3], 9.0, None, 4)]
    df = spark.createDataFrame(rows, "location string, continent string, report_date timestamp_ntz, population double, "
                               "total_cases double, total_deaths long")
    got = [tuple(r)[2:] for r in repair.repair_panel(df).orderBy("report_day").collect()]
    assert got == [("X", 9.0, True, None, None, None, None), ("X", 9.0, True, 7.0, 7.0, 3, 3), ("X", 9.0, False, 7.0, 0.0, 3, 0),
                   ("X", 9.0, True, 7.0, 0.0, 3, 0), (None, 9.0, True, 7.0, 0.0, 4, 1)]
