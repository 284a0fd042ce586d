"""Salary comparisons at the company, location and department levels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, try_divide, when

from martwork.functions.nested import true_condition_names
from martwork.functions.numbers import compare_to_mean, mean_exceeds, sign_label
from martwork.operators.joins import scalar_aggregates, with_group_aggregates
from martwork.operators.ordering import SortKey, asc, desc
from martwork.operators.ranking import first_value_as_scalar, top_n
from martwork.operators.shaping import union_with_label
from martwork.operators.windows import SplitWindow
from martwork.plans.staff import HOME_CITY, get_department_sites
from martwork.sources.files import materialize
from martwork.sources.tables import read_table


def staff_vs_company_pay(
    spark: SparkSession, data_dir: str, city: str = HOME_CITY
) -> DataFrame:
    """Compare each salary with the company mean, minimum and maximum, and the mean in ``city``.

    The city mean weights each employee by the number of sites their department has in that city.
    """
    paid_staff = read_table(spark, data_dir, "employees").filter(isnotnull("salary"))
    company_stats = scalar_aggregates(
        paid_staff,
        total=F.sum("salary"),
        count=F.count("*"),
        low=F.min("salary"),
        high=F.max("salary"),
    )
    all_sites = get_department_sites(read_table(spark, data_dir, "departments"))
    city_pay = paid_staff.groupBy("department").agg(*_salary_aggregates())
    city_pay = city_pay.join(
        all_sites.filter(col("dept_location") == city), "department"
    )
    city_stats = scalar_aggregates(
        city_pay, total=F.sum("total_salary"), count=F.sum("salary_count")
    )
    return paid_staff.withColumns(
        {"company": company_stats, "local": city_stats}
    ).select(
        "emp_id",
        "salary",
        _compare_to_mean("company.total", "company.count").alias("vs_company"),
        (col("salary") == col("company.high")).alias("is_highest"),
        (col("salary") == col("company.low")).alias("is_lowest"),
        (compare_to_mean("salary", "local.total", "local.count") > 0).alias(
            "above_location_mean"
        ),
    )


def staff_vs_department_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salary with the mean, minimum and maximum of the employee's department."""
    return _with_department_pay(read_table(spark, data_dir, "employees")).select(
        "emp_id",
        "department",
        "salary",
        col("avg_salary").alias("department_avg"),
        _compare_to_mean("total_salary", "salary_count").alias("vs_department"),
        (col("salary") == col("max_salary")).alias("is_highest"),
        (col("salary") == col("min_salary")).alias("is_lowest"),
    )


def department_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top earners, excluding departments where all salaries are equal."""
    staff = _with_department_pay(read_table(spark, data_dir, "employees"))
    salary = col("salary")
    return staff.filter(
        (salary == col("max_salary")) & (salary > col("min_salary"))
    ).select(
        "emp_id",
        "emp_name",
        "department",
        "salary",
        col("avg_salary").alias("department_avg"),
    )


def department_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay per department, rank by total pay and flag means above the company mean."""
    employees = read_table(spark, data_dir, "employees")
    dept_stats = materialize(employees.groupBy("department").agg(*_salary_aggregates()))
    company_stats = scalar_aggregates(
        dept_stats, total=F.sum("total_salary"), count=F.sum("salary_count")
    )
    above_company_avg = mean_exceeds(
        col("total_salary"),
        col("salary_count"),
        company_stats["total"],
        company_stats["count"],
    )
    order = [desc("total_salary"), asc("department", nulls_first=False)]
    ranked = (
        SplitWindow(dept_stats, by=[], order=order)
        .row_number("total_position")
        .result()
    )
    return ranked.select(
        *dept_stats.columns,
        above_company_avg.eqNullSafe(True).alias("above_company_avg"),
        "total_position",
    )


def department_by_total_pay(
    spark: SparkSession, data_dir: str, position: int = 2
) -> DataFrame:
    """Return the non-null department at ``position`` by total pay (default: second highest)."""
    dept_stats = _aggregate_department_pay(read_table(spark, data_dir, "employees"))
    selected = top_n(
        dept_stats, [desc("total_salary"), asc("department")], 1, skip=position - 1
    )
    return selected.select("position", "department", "total_salary")


def department_mean_pay_extremes(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Return the top and bottom ``count`` non-null departments by mean salary."""
    dept_stats = _aggregate_department_pay(read_table(spark, data_dir, "employees"))
    sort_keys = {"highest": desc("avg_salary"), "lowest": asc("avg_salary")}
    rankings = {
        label: top_n(dept_stats, [key, asc("department")], count)
        for label, key in sort_keys.items()
    }
    return union_with_label("extreme", rankings).select(
        "extreme", "position", "department", "avg_salary"
    )


def staff_in_qualifying_departments(
    spark: SparkSession,
    data_dir: str,
    total_above: int = 100_000,
    lowest_above: int = 45_000,
    highest_above: int = 65_000,
) -> DataFrame:
    """Return one row per employee for each pay or headcount condition their department meets."""
    employees = read_table(spark, data_dir, "employees").filter(isnotnull("department"))
    conditions = {
        "total_pay": F.sum("salary") > total_above,
        "lowest_pay": F.min("salary") > lowest_above,
        "high_earner": F.max("salary") > highest_above,
        "headcount": F.count("*") > 1,
    }
    passed = true_condition_names(conditions).alias("passed")
    return with_group_aggregates(
        employees, ["department"], passed, spread_by="emp_id"
    ).select(explode("passed").alias("test_name"), "emp_id", "department", "salary")


def staff_of_picked_groups(
    spark: SparkSession, data_dir: str, colleague: str = "Orvane Teskily"
) -> DataFrame:
    """Return the employees in each of four selected groups.

    The groups are the department with the highest total pay, the department with the lowest
    salary, the largest team, and the department of the employee named ``colleague``.
    """
    employees = read_table(spark, data_dir, "employees")

    def get_top_group(group_col: str, metric: Column, sort_key: SortKey) -> Column:
        candidates = (
            employees.groupBy(group_col).agg(metric.alias(sort_key.name)).dropna()
        )
        return first_value_as_scalar(candidates, [sort_key, asc(group_col)], group_col)

    name_matches = employees.filter(col("emp_name") == colleague)
    department = col("department")
    team = col("team_name")
    conditions = {
        "highest_total": department
        == get_top_group("department", F.sum("salary"), desc("total")),
        "lowest_minimum": department
        == get_top_group("department", F.min("salary"), asc("lowest")),
        "largest_team": team == get_top_group("team_name", F.count("*"), desc("size")),
        "same_as_named": department
        == first_value_as_scalar(name_matches, [asc("emp_id")], "department"),
    }
    members = employees.withColumns(conditions).withColumn(
        "pick", explode(true_condition_names({name: col(name) for name in conditions}))
    )
    group_name = when(col("pick") == "largest_team", team).otherwise(department)
    return members.select(
        "pick", group_name.alias("group_name"), "emp_id", "emp_name", "salary"
    )


def _salary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("headcount"),
        F.count("salary").alias("salary_count"),
        F.sum("salary").alias("total_salary"),
        try_divide(F.sum("salary"), F.count("salary")).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ]


def _filter_paid_staff(employees: DataFrame) -> DataFrame:
    return employees.filter(isnotnull("department") & isnotnull("salary"))


def _aggregate_department_pay(employees: DataFrame) -> DataFrame:
    return (
        _filter_paid_staff(employees).groupBy("department").agg(*_salary_aggregates())
    )


def _with_department_pay(employees: DataFrame) -> DataFrame:
    staff = _filter_paid_staff(employees)
    return with_group_aggregates(
        staff, ["department"], *_salary_aggregates(), spread_by="emp_id"
    )


def _compare_to_mean(total_col: str, count_col: str) -> Column:
    difference = compare_to_mean("salary", total_col, count_col)
    return sign_label(difference, positive="above", negative="below", zero="equal")
