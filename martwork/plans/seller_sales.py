"""Employee sales reports: transaction histories, quartiles and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    trunc,
    try_divide,
)

from martwork.functions.numbers import floor_of_mean, rounded_percent
from martwork.operators.joins import scalar_aggregates
from martwork.operators.ordering import asc, desc
from martwork.operators.windows import SplitWindow
from martwork.sources.files import materialize
from martwork.sources.tables import read_table

_SALE_COLUMNS = ("sale_id", "emp_id", "sale_date", "sale_amount")
_CHRONOLOGICAL_ORDER = (asc("sale_date"), asc("sale_id"))


def sales_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's running totals by date, by sale and month to date."""
    sales = read_table(spark, data_dir, "staff_sales")
    sales = sales.select(*_SALE_COLUMNS, trunc("sale_date", "month").alias("month"))
    return (
        SplitWindow(sales, by=["emp_id"], order=[asc("month"), *_CHRONOLOGICAL_ORDER])
        .running_sum("total_to_sale", "sale_amount")
        .running_sum("total_to_date", "sale_amount", ties="sale_date")
        .running_sum("month_to_date", "sale_amount", ties="sale_date", restart="month")
        .result()
        .select(*_SALE_COLUMNS, "total_to_date", "total_to_sale", "month_to_date")
    )


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seller's previous and next amounts to each sale, with absolute and percent change."""
    sales = read_table(spark, data_dir, "staff_sales").select(*_SALE_COLUMNS)
    return (
        SplitWindow(sales, by=["emp_id"], order=_CHRONOLOGICAL_ORDER)
        .previous("previous_amount", "sale_amount")
        .next("next_amount", "sale_amount")
        .result()
        .withColumn("difference", col("sale_amount") - col("previous_amount"))
        .withColumn("growth_pct", rounded_percent("difference", "previous_amount"))
    )


def sales_first_last_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seller's first and last amounts and a three-sale moving average to each sale."""
    sales = read_table(spark, data_dir, "staff_sales").select(*_SALE_COLUMNS)
    return (
        SplitWindow(sales, by=["emp_id"], order=_CHRONOLOGICAL_ORDER)
        .first("first_amount", "sale_amount")
        .last("last_amount", "sale_amount")
        .moving_average("moving_avg_3", "sale_amount", 3)
        .result()
    )


def sales_previous_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the id and amount of the previous sale across all sellers."""
    sales = read_table(spark, data_dir, "staff_sales")
    sales = sales.withColumn("sale", struct("sale_id", "sale_amount"))
    lagged = (
        SplitWindow(sales, by=[], order=_CHRONOLOGICAL_ORDER)
        .previous("previous", "sale")
        .result()
    )
    return lagged.select(
        *_SALE_COLUMNS,
        col("previous.sale_id").alias("previous_sale_id"),
        col("previous.sale_amount").alias("previous_amount"),
    )


def sale_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to a quartile by amount; quartile 1 contains the largest sales."""
    sales = read_table(spark, data_dir, "staff_sales").select(
        "sale_id", "emp_id", "sale_amount"
    )
    window = SplitWindow(sales, by=[], order=[desc("sale_amount"), asc("sale_id")])
    return window.ntile("quartile", 4).result()


def sellers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with above-average totals, each with their count of above-average sales."""
    sales = read_table(spark, data_dir, "staff_sales").filter(isnotnull("sale_amount"))
    aggregates = [
        count("*").alias("sale_count"),
        F.sum("sale_amount").alias("total_sales"),
    ]
    means = scalar_aggregates(
        sales.groupBy("emp_id").agg(*aggregates),
        sale_floor=floor_of_mean(F.sum("total_sales"), F.sum("sale_count")),
        seller_floor=floor_of_mean(F.sum("total_sales"), count("*")),
        seller=try_divide(F.sum("total_sales"), count("*")),
    )
    sellers = (
        sales.withColumn("is_large", col("sale_amount") > means["sale_floor"])
        .groupBy("emp_id")
        .agg(*aggregates, count_if("is_large").alias("large_sales"))
        .filter(col("total_sales") > means["seller_floor"])
        .withColumn("avg_total", means["seller"])
    )
    return sellers.join(read_table(spark, data_dir, "employees"), "emp_id").select(
        "emp_id", "emp_name", "sale_count", "total_sales", "avg_total", "large_sales"
    )


def department_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by total sales per department, with the department total and top seller."""
    totals = (
        read_table(spark, data_dir, "staff_sales")
        .filter(isnotnull("sale_amount"))
        .groupBy("emp_id")
        .agg(F.sum("sale_amount").alias("total_sales"))
    )
    employees = read_table(spark, data_dir, "employees").select(
        "emp_id", "emp_name", "department"
    )
    sellers = materialize(employees.join(totals, "emp_id"))
    return (
        SplitWindow(
            sellers, by=["department"], order=[desc("total_sales"), asc("emp_id")]
        )
        .row_number("position")
        .rank("sales_rank", ties="total_sales")
        .running_sum("running_total", "total_sales", ties="total_sales")
        .total("department_total", "total_sales")
        .first("best_emp_name", "emp_name")
        .result()
    )
