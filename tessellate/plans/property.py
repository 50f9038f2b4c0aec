"""Property-sale record cleaning over ``parcel_sales``.

The cleaning job converts dates, fills missing property addresses from other sales
of the same parcel, splits property and owner addresses into parts, recodes the
vacancy flag and removes re-entered sales. The pieces are also available as
separate reports for previewing each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions import split_first, split_from_right
from tessellate.operators import cleaning as cl
from tessellate.operators import relational as rel
from tessellate.session import output_path
from tessellate.sources import scan_table

# Vacancy codes written as one letter, and the words that replace them.
VACANCY_CODES = {"Y": "Yes", "N": "No"}

# Columns that identify a re-entered sale.
SALE_IDENTITY = ["parcel_id", "property_address", "sale_date", "sale_price", "legal_reference"]

SALE_COLUMNS = ["unique_id", "parcel_id", "land_use", "property_address", "sale_date", "sale_price",
                "legal_reference", "sold_as_vacant", "owner_name", "owner_address", "acreage",
                "year_built", "bedrooms", "full_bath"]


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "parcel_sales")


def sale_date_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale's calendar date beside its recorded timestamp."""
    df = _sales(spark, base_dir).select("unique_id", "sale_date")
    return cl.standardize_date(df, "sale_date", "sale_date_converted")


def parcel_sibling_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview of address imputation: sales missing an address, paired with every
    other sale of their parcel and the value they would take."""
    df = _sales(spark, base_dir).select("unique_id", "parcel_id", "property_address")
    return cl.sibling_pairs(df, "parcel_id", "unique_id", "property_address")


def parcel_address_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing property addresses filled from other sales of the same parcel."""
    df = _sales(spark, base_dir).select("unique_id", "parcel_id", "property_address")
    return cl.fill_from_siblings(df, "parcel_id", "property_address", flag="was_filled")


def property_address_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property address split into street part and city at the first comma."""
    df = _sales(spark, base_dir).select("unique_id", "property_address")
    return cl.split_at_first(df, "property_address", ("property_split_address", "property_split_city"))


OWNER_PARTS = ("owner_split_state", "owner_split_city", "owner_split_address")


def owner_address_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner address split into street, city and state, counted from the right."""
    df = _sales(spark, base_dir).select("unique_id", "owner_address")
    out = cl.split_parts_from_right(df, "owner_address", OWNER_PARTS)
    return out.select("unique_id", "owner_address", "owner_split_address", "owner_split_city",
                      "owner_split_state")


def vacancy_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each raw vacancy value, NULL included."""
    return rel.value_counts(_sales(spark, base_dir), "sold_as_vacant", "n_rows", count_nulls=True)


def vacancy_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-letter vacancy codes replaced by words."""
    df = _sales(spark, base_dir).select("unique_id", "sold_as_vacant")
    return cl.recode(df, "sold_as_vacant", VACANCY_CODES)


def vacancy_recoded_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of recoded vacancy values, counting non-NULL values."""
    return rel.value_counts(vacancy_recode(spark, base_dir), "sold_as_vacant", "n_values",
                            count_nulls=False)


def repeated_owner_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner addresses on more than one sale, the missing address included."""
    return rel.repeated_values(_sales(spark, base_dir), ["owner_address"], "n_rows")


def parcel_duplicate_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-entered sales: every row after the first (by id) of a group of identical
    sales, with its position in the group."""
    out = rel.later_rows_of_group(_sales(spark, base_dir), SALE_IDENTITY, "unique_id", "row_num")
    return out.select(*SALE_COLUMNS, "row_num")


def parcel_sales_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sale per group of identical sales, the lowest id."""
    return rel.keep_first_of_group(_sales(spark, base_dir), SALE_IDENTITY, "unique_id").select(*SALE_COLUMNS)


CLEANED_COLUMNS = ["unique_id", "parcel_id", "land_use", "property_address", "sale_date",
                   "sale_date_converted", "sale_price", "legal_reference", "sold_as_vacant",
                   "owner_name", "owner_address", "acreage", "year_built", "bedrooms", "full_bath",
                   "property_split_address", "property_split_city", "owner_split_address",
                   "owner_split_city", "owner_split_state"]


def clean_property_sales(sales: DataFrame) -> DataFrame:
    """All cleaning steps before duplicate removal: the address fill, then the date and both
    address splits, set together, and the vacancy words."""
    df = cl.fill_from_siblings(sales, "parcel_id", "property_address")
    street, city = split_first("property_address")
    owner = dict(zip(OWNER_PARTS, split_from_right("owner_address", len(OWNER_PARTS))))
    df = cl.update_columns(df, {"sale_date_converted": F.to_date("sale_date"), "property_split_address": street,
                                "property_split_city": city, **owner})
    return cl.recode(df, "sold_as_vacant", VACANCY_CODES).select(*CLEANED_COLUMNS)


def property_sales_cleaning_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict:
    """The whole cleaning job: write the cleaned table as a new table and the removed
    duplicates as a side output. The cleaned rows are written once and both outputs
    are selected from that copy, so the imputation runs once."""
    out_dir = out_dir or output_path(spark, "property_sales_cleaned", fresh=True)
    staged = f"{out_dir}/_staged"
    clean_property_sales(_sales(spark, base_dir)).write.mode("overwrite").parquet(staged)
    cleaned = spark.read.parquet(staged)
    rel.keep_first_of_group(cleaned, SALE_IDENTITY, "unique_id").write.mode("overwrite").parquet(f"{out_dir}/table")
    cleaned.join(spark.read.parquet(f"{out_dir}/table").select("unique_id"), "unique_id", "left_anti") \
        .write.mode("overwrite").parquet(f"{out_dir}/removed_duplicates")
    return {"table": f"{out_dir}/table", "removed": f"{out_dir}/removed_duplicates"}


def property_sales_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job and return the cleaned table."""
    info = property_sales_cleaning_job(spark, base_dir)
    return spark.read.parquet(info["table"])


# ---------------------------------------------------------------- DuckDB statements

_FILL = """(SELECT s.* REPLACE (coalesce(s.property_address, d.donor) AS property_address),
        s.property_address IS NULL AND d.donor IS NOT NULL AS was_filled
 FROM parcel_sales s LEFT JOIN (SELECT parcel_id, min(property_address) AS donor FROM parcel_sales
                                WHERE property_address IS NOT NULL GROUP BY parcel_id) d
   ON s.parcel_id = d.parcel_id)"""


def _first_sql(a: str) -> tuple[str, str]:
    return (f"CASE WHEN instr({a}, ',') > 0 THEN substr({a}, 1, instr({a}, ',') - 1) ELSE {a} END",
            f"CASE WHEN instr({a}, ',') > 0 THEN substr({a}, instr({a}, ',') + 1) END")


def _right_sql(a: str, i: int) -> str:
    parts = f"string_split(replace({a}, ',', '.'), '.')"
    return f"CASE WHEN len({parts}) <= 4 THEN nullif({parts}[-{i}], '') END"


_VAC = "CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END"

SALE_DATE_STANDARDIZE_SQL = """
SELECT unique_id, sale_date, CAST(sale_date AS DATE) AS sale_date_converted FROM parcel_sales"""

PARCEL_SIBLING_PAIRS_SQL = """
SELECT a.unique_id AS a_unique_id, b.unique_id AS b_unique_id, a.parcel_id,
       a.property_address AS a_property_address, b.property_address AS b_property_address,
       coalesce(a.property_address, b.property_address) AS fill_address
FROM parcel_sales a JOIN parcel_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL"""

PARCEL_ADDRESS_FILL_SQL = f"""
SELECT unique_id, parcel_id, property_address, was_filled FROM {_FILL} t"""

PROPERTY_ADDRESS_SPLIT_SQL = f"""
SELECT unique_id, property_address, {_first_sql('property_address')[0]} AS property_split_address,
       {_first_sql('property_address')[1]} AS property_split_city
FROM parcel_sales"""

OWNER_ADDRESS_SPLIT_SQL = f"""
SELECT unique_id, owner_address, {_right_sql('owner_address', 3)} AS owner_split_address,
       {_right_sql('owner_address', 2)} AS owner_split_city,
       {_right_sql('owner_address', 1)} AS owner_split_state
FROM parcel_sales"""

VACANCY_VALUE_COUNTS_SQL = """
SELECT sold_as_vacant, count(*) AS n_rows FROM parcel_sales GROUP BY sold_as_vacant"""

VACANCY_RECODE_SQL = f"""SELECT unique_id, {_VAC} AS sold_as_vacant FROM parcel_sales"""

VACANCY_RECODED_COUNTS_SQL = f"""
SELECT v AS sold_as_vacant, count(v) AS n_values
FROM (SELECT {_VAC} AS v FROM parcel_sales) t GROUP BY v"""

REPEATED_OWNER_ADDRESSES_SQL = """
SELECT owner_address, count(*) AS n_rows FROM parcel_sales GROUP BY owner_address HAVING count(*) > 1"""

_NUMBERED = """(SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_date,
                                             sale_price, legal_reference ORDER BY unique_id) AS row_num
 FROM parcel_sales)"""

PARCEL_DUPLICATE_SALES_SQL = f"""SELECT * FROM {_NUMBERED} t WHERE row_num > 1"""

PARCEL_SALES_DEDUP_SQL = f"""SELECT * EXCLUDE (row_num) FROM {_NUMBERED} t WHERE row_num = 1"""

PROPERTY_SALES_CLEANING_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT unique_id, parcel_id, land_use, property_address, sale_date,
         CAST(sale_date AS DATE) AS sale_date_converted, sale_price, legal_reference,
         {_VAC} AS sold_as_vacant, owner_name, owner_address, acreage, year_built, bedrooms, full_bath,
         {_first_sql('property_address')[0]} AS property_split_address,
         {_first_sql('property_address')[1]} AS property_split_city,
         {_right_sql('owner_address', 3)} AS owner_split_address,
         {_right_sql('owner_address', 2)} AS owner_split_city,
         {_right_sql('owner_address', 1)} AS owner_split_state,
         row_number() OVER (PARTITION BY parcel_id, property_address, sale_date, sale_price,
                            legal_reference ORDER BY unique_id) AS rn
  FROM {_FILL} f) t
WHERE rn = 1"""
