import datetime as dt

import numpy as np
import pytest

from tessellate.plans import property_reports as reports
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["parcel_sale_price_outliers", "property_market_report"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(getattr(reports, name)(spark, base), base, getattr(reports, name.upper() + "_SQL"))


def test_other_sales_leave_out_all_entries_of_the_own_sale(spark, tmp_path):
    def sale(uid, day, price):
        return uid, "p", dt.datetime(2020, 1, day), float(price), f"r{day}"

    rows = [sale(1, 1, 5), sale(2, 1, 5), sale(3, 2, 1000), sale(4, 3, 2000), sale(5, 4, 9000), sale(6, 4, 9000)]
    spark.createDataFrame(rows, "unique_id bigint, parcel_id string, sale_date timestamp_ntz, sale_price double, "
                          "legal_reference string").write.parquet(f"{tmp_path}/parcel_sales.parquet")
    got = sorted(tuple(r) for r in reports.parcel_sale_price_outliers(spark, str(tmp_path)).collect())
    assert got == [(1, *rows[0][1:4], 3, 2000.0), (2, *rows[1][1:4], 3, 2000.0)]
    wide = reports.parcel_sale_price_outliers(spark, str(tmp_path), share=0.9)
    assert {r.unique_id: r.other_median_price for r in wide.collect()} == {1: 2000.0, 2: 2000.0, 3: 2000.0}


def test_levels_solve_the_least_squares_problem():
    rng = np.random.default_rng(5)
    pairs = [(int(a), int(b), float(rng.normal())) for a, b in np.sort(rng.integers(0, 5, (40, 2)))]
    design = np.zeros((len(pairs), 5))
    for row, (a, b, _) in zip(design, pairs):
        row[b] += 1
        row[a] -= 1
    want = np.linalg.lstsq(design[:, 1:], np.array([g for *_, g in pairs]), rcond=None)[0]
    got = reports.index_levels([(a, b, 1, g) for a, b, g in pairs] + [(5, 6, 2, 1.0)], 7)
    assert got[0] == 0 and np.allclose(got[1:5], want) and got[5:] == [None, None]


def test_price_index_covers_the_quarters_of_repeated_sales(spark, sf01):
    got = reports.repeat_sales_price_index(spark, sf01).orderBy("quarter_start").toPandas()
    pairs = duck(sf01, f"""
        WITH sales AS (
          SELECT parcel_id, date_trunc('quarter', sale_date) AS q,
                 lag(date_trunc('quarter', sale_date)) OVER (PARTITION BY parcel_id ORDER BY sale_date, unique_id) AS p
          FROM ({reports.PROPERTY_SALES_CLEANING_SQL}) WHERE sale_price > 0
           AND unique_id NOT IN (SELECT unique_id FROM ({reports.PARCEL_SALE_PRICE_OUTLIERS_SQL})))
        SELECT 2 * count(*) FILTER (WHERE p <> q) AS n FROM sales""")
    assert got.index_value[0] == 100 and got.n_pairs.sum() == pairs.n[0]
    assert got.index_value.dropna().between(20, 500).all()


def test_no_repeated_sale_gives_an_empty_index():
    assert reports.index_levels([], 0) == []
