"""Source table schemas, readers and SQL helpers.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martwork.sources.files import join_path, find

SCHEMAS = {
    "order_feed": """
        change_id bigint, order_id bigint, customer_id bigint, product_id bigint, quantity bigint,
        price double, order_status string, created_at timestamp_ntz, updated_at timestamp_ntz,
        is_deleted int, fetched_at timestamp_ntz""",
    "customer_feed": """
        change_id bigint, customer_id bigint, customer_name string, city string, email string,
        phone string, signup_date date, updated_at timestamp_ntz, fetched_at timestamp_ntz""",
    "products": "product_id bigint, product_name string, category string",
    "payments": """
        payment_id bigint, order_id bigint, amount double, currency string, payment_status string,
        paid_at timestamp_ntz""",
    "shop_orders": """
        row_no bigint, order_id bigint, customer_name string, product_name string,
        category string, sales_region string, amount double, quantity bigint, order_date string,
        order_status string""",
    "landed_files": """
        file_id bigint, source_system string, fetched_at timestamp_ntz, status_code int,
        payload string""",
    "country_gdp": "country_name string, gdp_usd_billion bigint, gdp_growth_pct double",
    "departments": "dept_id bigint, dept_name string, dept_location string",
    "employees": """
        emp_id bigint, emp_name string, department string, team_name string, salary bigint,
        hire_date date""",
    "staff_sales": "sale_id bigint, emp_id bigint, sale_amount bigint, sale_date date",
    "driver_trips": """
        trip_id bigint, trip_kind string, driver_id string, city string, trip_date date,
        delivery_time_minutes bigint, ride_fare bigint""",
    "watch_history": """
        user_id bigint, movie_name string, watch_time_minutes bigint, watch_date date""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(join_path(data_dir, f"{name}.parquet"))


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register each table in ``data_dir`` as a temp view and run a Spark SQL statement."""
    for file_name in find(spark, data_dir, "*.parquet"):
        name = file_name.removesuffix(".parquet")
        read_table(spark, data_dir, name).createOrReplaceTempView(f"`{name}`")
    return spark.sql(statement)


def run_sql_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query over named DataFrames without modifying the session's temp views.

    The query is wrapped in a subquery, so DDL and DML statements fail to parse.
    """
    sql_kwargs = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = [
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, sql_kwargs, strict=True)
    ]
    subquery = f"(\n{query.strip().removesuffix(';')}\n)"
    if not tables:
        return spark.sql(subquery)
    escaped_subquery = subquery.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {', '.join(ctes)} {escaped_subquery}", **sql_kwargs)
