"""Revenue by geography, from order lines and snowflake schema dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwork.operators.joins import roll_up
from martwork.sources.tables import read_table

# Each entry is (foreign key, referenced table, primary key).
_DIMENSION_CHAIN = (
    ("l_orderkey", "orders", "o_orderkey"),
    ("o_custkey", "customer", "c_custkey"),
    ("c_nationkey", "nation", "n_nationkey"),
    ("n_regionkey", "region", "r_regionkey"),
)


def snowflake_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order line count, quantity and gross revenue by customer region and nation."""
    measures = {
        "line_count": lit(1),
        "total_quantity": col("l_quantity"),
        "revenue": col("l_extendedprice"),
    }
    line_items = read_table(spark, data_dir, "lineitem")
    dimensions = [
        (fk, read_table(spark, data_dir, table), pk)
        for fk, table, pk in _DIMENSION_CHAIN
    ]
    totals = roll_up(line_items, dimensions, ["r_name", "n_name"], measures)
    return totals.withColumnsRenamed({"r_name": "region_name", "n_name": "nation_name"})
