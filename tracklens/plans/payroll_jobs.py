"""Payroll reports: sums and maxima, whole-row argmax, top-N per group, means (SQL-callable
and mergeable), catalog appends and a global ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.functions.sql_functions import register_zero_filled_avg
from tracklens.operators.ranking import global_positions, top_n_per_group
from tracklens.session import unique_name, work_path
from tracklens.sources import catalog, files
from tracklens.sources.tables import read_table, table_path

PAY_COLS = ("pay_id", "emp_id", "name", "gender", "dept", "salary", "pay_month")


def _payroll(spark, base):
    return read_table(spark, base, "payroll")


def _payments(spark, base):
    """One row per pay_id (rows loaded twice are exact copies)."""
    return _payroll(spark, base).dropDuplicates(["pay_id"])


def dept_salary_sum_max(spark: SparkSession, base: str) -> DataFrame:
    """Per dept in one pass: ``dept, total_salary, max_salary, payments``."""
    return _payments(spark, base).groupBy("dept").agg(
        F.sum("salary").alias("total_salary"), F.max("salary").alias("max_salary"),
        F.count(F.lit(1)).cast("long").alias("payments"))


def global_salary_total(spark: SparkSession, base: str) -> DataFrame:
    """One grand total (double, no integer overflow) and the number of payments."""
    return _payments(spark, base).agg(F.sum("salary").alias("total_salary"),
                                      F.count(F.lit(1)).cast("long").alias("payments"))


def _largest(df: DataFrame, group: str, cols) -> DataFrame:
    """Whole row with the largest salary per group, ties by lowest pay_id (a partial ``max_by``)."""
    row = F.struct(*cols)
    return (df.where(F.col("salary").isNotNull())
            .groupBy(group).agg(F.max_by(row, F.struct("salary", (-F.col("pay_id")).alias("p"))).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) if c != group else F.col(group) for c in cols]))


def largest_payment_per_dept(spark: SparkSession, base: str) -> DataFrame:
    """The whole payroll row with the largest salary in each dept."""
    cols = ["dept", "pay_id", "emp_id", "name", "gender", "salary", "pay_month"]
    return _largest(_payroll(spark, base), "dept", cols)


def top_row_per_month(spark: SparkSession, base: str) -> DataFrame:
    """The largest payment row of each month: ``pay_month, pay_id, emp_id, salary``."""
    return _largest(_payroll(spark, base), "pay_month", ["pay_month", "pay_id", "emp_id", "salary"])


def register_payroll_table(spark: SparkSession, base: str, name: str | None = None) -> str:
    """Register the payroll file as an external catalog table and return its name."""
    name = name or unique_name("payroll")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{table_path(base, 'payroll')}'")
    return name


def top3_salary_by_gender(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per gender value, the ``n`` people (emp_id, name, gender as stored) with the highest
    total salary, read from the payroll catalog table: ``gender, rn, emp_id, name, total_salary``."""
    table = catalog.read_catalog_table(spark, register_payroll_table(spark, base))
    totals = (table.dropDuplicates(["pay_id"])
              .groupBy("emp_id", "name", "gender").agg(F.sum("salary").alias("total_salary")))
    ranked = top_n_per_group(totals, ["gender"],
                             [F.col("total_salary").desc_nulls_last(), F.col("emp_id"), F.col("name")], n)
    return ranked.select("gender", F.col("rn").cast("int"), "emp_id", "name", "total_salary")


def udaf_mean_salary(spark: SparkSession, base: str) -> DataFrame:
    """Per dept, the mean salary reading nulls as 0: ``dept, mean_salary, rows``.

    SQL users get the same average as the aggregate ``zero_filled_avg``.  The report itself
    uses built-in aggregates, which are partial, so a large dept is no bottleneck.
    """
    register_zero_filled_avg(spark)
    return _payments(spark, base).groupBy("dept").agg(F.avg(F.coalesce("salary", F.lit(0.0))).alias("mean_salary"),
                                                      F.count(F.lit(1)).cast("long").alias("rows"))


def mergeable_mean_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Mean salary per dept merged from stored monthly partial (sum, count) rows."""
    partials = (_payments(spark, base).where(F.col("salary").isNotNull())
                .groupBy("dept", "pay_month")
                .agg(F.sum("salary").alias("salary_sum"), F.count(F.lit(1)).alias("salary_count")))
    path = work_path(spark, "salary-partials")
    files.write_parquet(partials, path)
    stored = files.read_parquet(spark, path)
    return (stored.groupBy("dept")
            .agg(F.sum("salary_sum").alias("_s"), F.sum("salary_count").alias("payments"))
            .select("dept", (F.col("_s") / F.col("payments")).alias("mean_salary"),
                    F.col("payments").cast("long")))


def payroll_table_append(spark: SparkSession, base: str, times: int = 2) -> DataFrame:
    """Append the payroll rows ``times`` times to a new catalog table; rows per month read back."""
    name = unique_name("payroll_history")
    path = work_path(spark, "payroll-history")
    rows = _payroll(spark, base)
    for _ in range(times):
        catalog.append_to_table(rows, name, path)
    return spark.table(name).groupBy("pay_month").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def payroll_sorted_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every payroll row with its position in (dept, salary desc nulls last, pay_id) order."""
    rows = _payroll(spark, base).select("pay_id", "dept", "salary")
    order = [F.col("dept").asc_nulls_first(), F.col("salary").desc_nulls_last(), F.col("pay_id").asc()]
    return global_positions(rows, order).select("position", "pay_id", "dept", "salary")


# ---------------------------------------------------------------- DuckDB reference SQL

_PAYMENTS = "(SELECT DISTINCT * FROM payroll)"

DEPT_SALARY_SUM_MAX_SQL = f"""
SELECT dept, SUM(salary) AS total_salary, MAX(salary) AS max_salary, COUNT(*) AS payments FROM {_PAYMENTS} GROUP BY dept
"""

GLOBAL_SALARY_TOTAL_SQL = f"SELECT SUM(salary) AS total_salary, COUNT(*) AS payments FROM {_PAYMENTS}"

LARGEST_PAYMENT_PER_DEPT_SQL = f"""
SELECT dept, pay_id, emp_id, name, gender, salary, pay_month FROM (
  SELECT *, row_number() OVER (PARTITION BY dept ORDER BY salary DESC, pay_id) AS rn FROM {_PAYMENTS}
  WHERE salary IS NOT NULL) WHERE rn = 1
"""

TOP_ROW_PER_MONTH_SQL = f"""
SELECT pay_month, pay_id, emp_id, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY pay_month ORDER BY salary DESC, pay_id) AS rn FROM {_PAYMENTS}
  WHERE salary IS NOT NULL) WHERE rn = 1
"""

TOP3_SALARY_BY_GENDER_SQL = f"""
SELECT gender, CAST(rn AS INTEGER) AS rn, emp_id, name, total_salary FROM (
  SELECT gender, emp_id, name, total_salary,
         row_number() OVER (PARTITION BY gender ORDER BY total_salary DESC NULLS LAST, emp_id, name) AS rn
  FROM (SELECT emp_id, name, gender, SUM(salary) AS total_salary FROM {_PAYMENTS} GROUP BY 1, 2, 3))
WHERE rn <= 3
"""

UDAF_MEAN_SALARY_SQL = f"""
SELECT dept, AVG(coalesce(salary, 0)) AS mean_salary, COUNT(*) AS rows FROM {_PAYMENTS} GROUP BY dept
"""

MERGEABLE_MEAN_BY_DEPT_SQL = f"""
SELECT dept, AVG(salary) AS mean_salary, COUNT(salary) AS payments FROM {_PAYMENTS}
WHERE salary IS NOT NULL GROUP BY dept
"""

PAYROLL_TABLE_APPEND_SQL = "SELECT pay_month, 2 * COUNT(*) AS rows FROM payroll GROUP BY pay_month"

PAYROLL_SORTED_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY dept, salary DESC NULLS LAST, pay_id) AS position, pay_id, dept, salary FROM payroll
"""
