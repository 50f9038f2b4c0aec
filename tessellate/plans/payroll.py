"""Top earners and salary shares per department over ``payroll``.

Departments compare as exact text; rows without a department form a group of their
own wherever a window groups them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessellate.operators import relational as rel
from tessellate.sources import scan_table

STAFF = ["employee_id", "first_name", "last_name", "department", "salary"]


def _staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "payroll").select(*STAFF)


def department_top_earners_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-1 salaries per department, ties kept."""
    return rel.top_per_group(_staff(spark, base_dir), "department", "salary")


def department_top_earners_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose salary equals the department maximum, with that maximum."""
    return rel.rows_at_group_max(_staff(spark, base_dir), "department", "salary", "max_salary")


def department_top_earners_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees matching a per-department maximum table on department and salary."""
    return rel.group_max_semi_join(_staff(spark, base_dir), "department", "salary")


def salary_share_of_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each salary as a fraction of its department's payroll, with the budget."""
    df = _staff(spark, base_dir).select("employee_id", "department", "salary")
    return rel.share_of_group(df, "department", "salary", "dpt_budget", "ratio_salary")


DEPARTMENT_TOP_EARNERS_RANK_SQL = """
SELECT employee_id, first_name, last_name, department, salary FROM (
  SELECT *, rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS rk FROM payroll) t
WHERE rk = 1"""

DEPARTMENT_TOP_EARNERS_MAX_SQL = """
SELECT * FROM (SELECT employee_id, first_name, last_name, department, salary,
                      max(salary) OVER (PARTITION BY department) AS max_salary FROM payroll) t
WHERE salary = max_salary"""

DEPARTMENT_TOP_EARNERS_EXISTS_SQL = """
SELECT employee_id, first_name, last_name, department, salary FROM payroll p
WHERE EXISTS (SELECT 1 FROM (SELECT department, max(salary) AS m FROM payroll
                             WHERE department IS NOT NULL GROUP BY department) d
              WHERE d.department = p.department AND d.m = p.salary)"""

SALARY_SHARE_OF_DEPARTMENT_SQL = """
SELECT employee_id, department, salary, dpt_budget,
       CAST(salary AS DOUBLE) / nullif(CAST(dpt_budget AS DOUBLE), 0) AS ratio_salary
FROM (SELECT employee_id, department, salary,
             CAST(sum(salary) OVER (PARTITION BY department) AS DECIMAL(28,0)) AS dpt_budget
      FROM payroll) t"""
