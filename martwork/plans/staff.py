"""Employee filters, headcounts and joins to the departments table.

The departments table has one row per site, so department names are not unique.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from martwork.functions.dates import within_last_days
from martwork.functions.nested import true_condition_names
from martwork.functions.text import ascii_ilike
from martwork.model import BUSINESS_DATE
from martwork.operators.joins import lookup_join
from martwork.operators.ordering import asc, desc
from martwork.operators.ranking import top_position
from martwork.operators.shaping import union_with_label
from martwork.sources.tables import read_table

HOME_CITY = "Velmora"
COUNTED_CITIES = {"velmora_count": "Velmora", "tarnwick_count": "Tarnwick"}


def get_department_sites(departments: DataFrame) -> DataFrame:
    """Rename ``dept_name`` to ``department`` to match the join key in the employees table."""
    return departments.withColumnRenamed("dept_name", "department")


def default_staff_filters(today: date) -> dict[str, Column]:
    """Return the employee filters most often requested by HR, keyed by name."""
    salary = col("salary")
    department = col("department")
    return {
        "high_pay": salary > 50_000,
        "fleet_high_pay": (department == "Fleet") & (salary > 60_000),
        "listed": department.isin("Fleet", "Treasury"),
        "not_fleet": ~department.isin("Fleet"),
        "mid_pay": salary.between(45_000, 60_000),
        "starts_m": ascii_ilike("emp_name", "m%"),
        "ends_n": ascii_ilike("emp_name", "%n"),
        "has_r": ascii_ilike("emp_name", "%r%"),
        "recent_hire": within_last_days("hire_date", 30, today),
        "no_department": department.isNull(),
    }


def staff_filter_screens(
    spark: SparkSession,
    data_dir: str,
    today: date = BUSINESS_DATE,
    filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per employee and matching filter, evaluating all filters in one scan."""
    matched_filters = true_condition_names(filters or default_staff_filters(today))
    return read_table(spark, data_dir, "employees").select(
        explode(matched_filters).alias("screen"),
        "emp_id",
        "emp_name",
        "department",
        "salary",
    )


def staff_department_locations(
    spark: SparkSession, data_dir: str, city: str = HOME_CITY
) -> DataFrame:
    """Join employees to their department's sites in four variants.

    ``matched`` drops employees with no site and ``city_only`` drops those with none in ``city``;
    ``all_staff`` and ``all_staff_city`` keep them. An inner join is the matched subset of a left
    join, so two joins produce all four variants.
    """
    employees = read_table(spark, data_dir, "employees")
    all_sites = get_department_sites(read_table(spark, data_dir, "departments"))

    def build_join_variants(
        sites: DataFrame, left_label: str, inner_label: str
    ) -> DataFrame:
        joined = lookup_join(
            employees, sites, ["department"], "left", spread_by="emp_id"
        )
        labels = when(isnull("dept_id"), lit([left_label])).otherwise(
            lit([left_label, inner_label])
        )
        return joined.select(
            explode(labels).alias("variant"),
            "emp_id",
            "emp_name",
            "dept_id",
            "dept_location",
        )

    city_sites = all_sites.filter(col("dept_location") == city)
    return build_join_variants(all_sites, "all_staff", "matched").unionByName(
        build_join_variants(city_sites, "all_staff_city", "city_only")
    )


def staff_outside_location(
    spark: SparkSession, data_dir: str, city: str = HOME_CITY
) -> DataFrame:
    """Return employees whose department has at least one site outside ``city``."""
    employees = read_table(spark, data_dir, "employees")
    other_sites = get_department_sites(
        read_table(spark, data_dir, "departments")
    ).filter(col("dept_location") != city)
    matched = lookup_join(
        employees, other_sites, ["department"], "left_semi", spread_by="emp_id"
    )
    return matched.select("emp_id", "emp_name", "department", "salary")


def staff_department_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with no matching department and departments with no employees."""
    employees = read_table(spark, data_dir, "employees")
    all_sites = get_department_sites(read_table(spark, data_dir, "departments"))
    unmatched_staff = lookup_join(
        employees, all_sites, ["department"], "left_anti", spread_by="emp_id"
    )
    unmatched_sites = all_sites.join(
        employees.select("department").distinct(), "department", "left_anti"
    )
    return union_with_label(
        "side",
        {
            "employee": unmatched_staff.select(
                col("emp_id").alias("row_id"), "department"
            ),
            "department": unmatched_sites.select(
                col("dept_id").alias("row_id"), "department"
            ),
        },
    )


def site_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site with its department's headcount, or 0 if it has no employees."""
    headcounts = read_table(spark, data_dir, "employees").groupBy("department").count()
    all_sites = get_department_sites(read_table(spark, data_dir, "departments"))
    return headcounts.join(all_sites, "department", "right").select(
        "dept_id", "department", "dept_location", zeroifnull("count").alias("headcount")
    )


def headcount_by_location(
    spark: SparkSession, data_dir: str, cities: Mapping[str, str] = COUNTED_CITIES
) -> DataFrame:
    """Return total, per-city and unknown-department headcounts by department and company-wide.

    Both tables are aggregated to one row per department before the join, so employees in a
    department with several sites are not double-counted.
    """
    headcounts = read_table(spark, data_dir, "employees").groupBy("department").count()
    site_summary = (
        get_department_sites(read_table(spark, data_dir, "departments"))
        .groupBy("department")
        .agg(
            count("*").alias("site_count"),
            *(
                bool_or(col("dept_location") == city).alias(name)
                for name, city in cities.items()
            ),
        )
    )
    conditions = {
        "total_employees": lit(True),
        **{name: col(name) for name in cities},
        "no_department_count": isnull("site_count"),
    }
    dept_counts = headcounts.join(site_summary, "department", "left").select(
        "department",
        *(
            when(cond, col("count")).otherwise(0).alias(name)
            for name, cond in conditions.items()
        ),
    )
    company_counts = dept_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in conditions)
    )
    return union_with_label(
        "scope", {"department": dept_counts, "company": company_counts}
    )


def team_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's size and highest-id member; mark the smallest and two largest teams."""
    teams = (
        read_table(spark, data_dir, "employees")
        .filter(isnotnull("team_name"))
        .groupBy("team_name")
        .agg(
            count("*").alias("team_size"),
            F.max("emp_id").alias("top_emp_id"),
            max_by("emp_name", "emp_id").alias("top_emp_name"),
        )
    )
    return teams.withColumns(
        {
            "top_position": top_position(
                teams, [desc("team_size"), asc("team_name")], 2
            ),
            "is_smallest": top_position(
                teams, [asc("team_size"), asc("team_name")], 1
            ).isNotNull(),
        }
    )
