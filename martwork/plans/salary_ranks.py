"""Employee salary rankings. Ties in row position are always broken by ascending ``emp_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from martwork.operators.ordering import SortKey, asc, desc
from martwork.operators.ranking import filter_by_dense_rank, top_n_per_group
from martwork.operators.windows import SplitWindow
from martwork.sources.tables import read_table

_EMPLOYEE_COLUMNS = ("emp_id", "emp_name", "department", "salary")


def salary_extremes(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the top and bottom ``count`` employees by salary, without duplicates."""
    paid_staff = (
        read_table(spark, data_dir, "employees")
        .filter(isnotnull("salary"))
        .select(*_EMPLOYEE_COLUMNS)
    )
    highest = paid_staff.orderBy(F.desc("salary"), "emp_id").limit(count)
    lowest = paid_staff.orderBy("salary", "emp_id").limit(count)
    return highest.union(lowest).distinct()


def salary_ranks_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row number, rank and dense rank per department by descending salary."""
    return _add_salary_ranks(
        read_table(spark, data_dir, "employees"), ["department"], desc("salary")
    )


def salary_ranks_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide row number, rank and dense rank by ascending salary."""
    return _add_salary_ranks(
        read_table(spark, data_dir, "employees"), [], asc("salary")
    )


def top_two_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two highest-paid employees in each department."""
    employees = read_table(spark, data_dir, "employees")
    top_earners = top_n_per_group(
        employees, ["department"], [desc("salary"), asc("emp_id")], 2
    )
    return top_earners.select("department", "position", "emp_id", "emp_name", "salary")


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees with the second-highest distinct salary in their department."""
    employees = read_table(spark, data_dir, "employees")
    second_highest = filter_by_dense_rank(
        employees, ["department"], desc("salary"), 2, spread_by="emp_id"
    )
    return second_highest.select(*_EMPLOYEE_COLUMNS)


def top_salary_tier(spark: SparkSession, data_dir: str, tiers: int = 3) -> DataFrame:
    """Return the employees in the highest salary ``ntile`` bucket (default: top third)."""
    employees = read_table(spark, data_dir, "employees").select(*_EMPLOYEE_COLUMNS)
    window = SplitWindow(employees, by=[], order=[desc("salary"), asc("emp_id")])
    return window.ntile("tier", tiers).result().filter(col("tier") == 1).drop("tier")


def _add_salary_ranks(
    employees: DataFrame, partition_cols: list[str], salary_order: SortKey
) -> DataFrame:
    salaries = employees.select("emp_id", "department", "salary")
    return (
        SplitWindow(salaries, partition_cols, order=[salary_order, asc("emp_id")])
        .row_number("row_num")
        .rank("salary_rank", ties="salary")
        .dense_rank("dense_salary_rank", ties="salary")
        .result()
    )
