import pytest

from tessellate.plans import payroll as pay
from tessellate.plans import property as prop
from tests.oracle import assert_same

PROPERTY = ["sale_date_standardize", "parcel_sibling_pairs", "parcel_address_fill",
            "property_address_split", "owner_address_split", "vacancy_value_counts", "vacancy_recode",
            "vacancy_recoded_counts", "repeated_owner_addresses", "parcel_duplicate_sales",
            "parcel_sales_dedup", "property_sales_cleaning"]
PAYROLL = ["department_top_earners_rank", "department_top_earners_max",
           "department_top_earners_exists", "salary_share_of_department"]


@pytest.mark.parametrize("name", PROPERTY)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_property_matches_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(getattr(prop, name)(spark, base), base, getattr(prop, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", PAYROLL)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_payroll_matches_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(getattr(pay, name)(spark, base), base, getattr(pay, name.upper() + "_SQL"))


def test_duplicates_partition_the_input(spark, odd):
    n = spark.read.parquet(f"{odd}/parcel_sales.parquet").count()
    dup = prop.parcel_duplicate_sales(spark, odd)
    keep = prop.parcel_sales_dedup(spark, odd)
    assert dup.count() + keep.count() == n
    assert dup.join(keep, "unique_id").count() == 0


def test_fill_keeps_row_count(spark, odd):
    n = spark.read.parquet(f"{odd}/parcel_sales.parquet").count()
    assert prop.parcel_address_fill(spark, odd).count() == n


def test_split_edge_rows(spark):
    from tessellate.operators import cleaning as cl
    rows = [(1, "1 MAIN ST, TOWN"), (2, "NO COMMA"), (3, "A, B, C"), (4, None), (5, ",X")]
    df = cl.split_at_first(spark.createDataFrame(rows, "id int, a string"), "a", ("s", "c"))
    got = {r.id: (r.s, r.c) for r in df.collect()}
    assert got == {1: ("1 MAIN ST", " TOWN"), 2: ("NO COMMA", None), 3: ("A", " B, C"),
                   4: (None, None), 5: ("", "X")}
    rows = [(1, "1 MAIN ST, TOWN, TN"), (2, "12 ST. JOHN, TOWN, TN"), (3, "A.B.C.D.E"),
            (4, "TOWN, TN"), (5, "A,,TN"), (6, None)]
    df = cl.split_parts_from_right(spark.createDataFrame(rows, "id int, a string"), "a",
                                   ("st", "city", "addr"))
    got = {r.id: (r.addr, r.city, r.st) for r in df.collect()}
    assert got[1] == ("1 MAIN ST", " TOWN", " TN")
    assert got[2] == (" JOHN", " TOWN", " TN")
    assert got[3] == (None, None, None)
    assert got[4] == (None, "TOWN", " TN")
    assert got[5] == ("A", None, "TN")
    assert got[6] == (None, None, None)


def test_top_earner_forms_agree(spark):
    # Made-up staff rows: a tie at the top, an all-NULL department and a NULL department.
    rows = [(1, "a", "x", "D1", 500), (2, "b", "x", "D1", 500), (3, "c", "x", "D1", 100),
            (4, "d", "x", "D2", None), (5, "e", "x", None, 300), (6, "f", "x", None, 200)]
    df = spark.createDataFrame(rows, "employee_id long, first_name string, last_name string, "
                                     "department string, salary long")
    from tessellate.operators import relational as rel
    ranked = {r.employee_id for r in rel.top_per_group(df, "department", "salary").collect()}
    maxed = {r.employee_id for r in rel.rows_at_group_max(df, "department", "salary").collect()}
    exists = {r.employee_id for r in rel.group_max_semi_join(df, "department", "salary").collect()}
    assert ranked == {1, 2, 4, 5}
    assert maxed == {1, 2, 5}
    assert exists == {1, 2}
