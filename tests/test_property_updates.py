import pytest
from pyspark.sql import functions as F

from tessellate.operators import cleaning as cl
from tessellate.plans import property_updates as updates
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_changes_match_sql(spark, which, request):
    base = request.getfixturevalue(which)
    assert_same(updates.property_sales_changes(spark, base), base, updates.PROPERTY_SALES_CHANGES_SQL)


def test_stored_table_follows_and_a_second_run_changes_nothing(spark, odd):
    sales = spark.read.parquet(f"{odd}/parcel_sales.parquet")
    updates.property_sales_changes(spark, odd, table="followed_sales")
    want = updates.cleaned_sales(sales)
    stored = spark.table("followed_sales")
    assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
    assert updates.update_stored_sales(sales, "followed_sales").isEmpty()


def test_first_run_inserts_and_lost_sales_are_deleted(spark, odd):
    sales = spark.read.parquet(f"{odd}/parcel_sales.parquet")
    first = updates.update_stored_sales(sales, "fresh_sales")
    assert {r.change for r in first.select("change").distinct().collect()} == {"insert"}
    gone = updates.update_stored_sales(sales.where(F.lit(False)), "fresh_sales")
    assert {r.change for r in gone.select("change").distinct().collect()} == {"delete"} and gone.count() == first.count()
    assert spark.table("fresh_sales").isEmpty()


def test_columns_swap_and_conditions_hold(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, "c", None), (None, "d", "e")], "id int, x string, y string")
    swapped = cl.update_columns(df, {"x": F.col("y"), "y": F.col("x")}).collect()
    assert [tuple(r) for r in swapped] == [(1, "b", "a"), (2, None, "c"), (None, "e", "d")]
    some = cl.update_columns(df, {"x": F.col("y"), "y": F.col("x"), "z": F.lit(1)}, F.col("id") == 1).collect()
    assert [tuple(r) for r in some] == [(1, "b", "a", 1), (2, "c", None, None), (None, "d", "e", None)]
