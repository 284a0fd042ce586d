"""Watch history reports for the video service. Every row counts as a view, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, when

from martwork.operators.ordering import desc
from martwork.operators.profiling import value_counts
from martwork.operators.ranking import top_per_group_with_ties
from martwork.sources.tables import read_table


def watch_time_totals(
    spark: SparkSession, data_dir: str, threshold_minutes: int = 200
) -> DataFrame:
    """Sum minutes watched per user and per day in one scan, flagging totals above the threshold."""
    views = read_table(spark, data_dir, "watch_history")
    totals = views.groupingSets(
        [["user_id"], ["watch_date"]], "user_id", "watch_date"
    ).agg(
        when(grouping("user_id") == 0, "user").otherwise("day").alias("grain"),
        F.sum("watch_time_minutes").alias("total_minutes"),
    )
    exceeds_threshold = (col("total_minutes") > threshold_minutes).eqNullSafe(True)
    return totals.select(
        "grain",
        "user_id",
        "watch_date",
        "total_minutes",
        exceeds_threshold.alias(f"over_{threshold_minutes}"),
    )


def most_watched_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title with the most views, breaking ties by ascending name."""
    view_counts = value_counts(
        read_table(spark, data_dir, "watch_history"), "movie_name"
    )
    top_title = view_counts.orderBy(F.desc("row_count"), "movie_name").limit(1)
    return top_title.withColumnRenamed("row_count", "view_count")


def top_title_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top title by total watch time, including ties."""
    totals = (
        read_table(spark, data_dir, "watch_history")
        .dropna(subset=["user_id", "movie_name", "watch_time_minutes"])
        .groupBy("user_id", "movie_name")
        .agg(F.sum("watch_time_minutes").alias("total_minutes"))
    )
    return top_per_group_with_ties(totals, ["user_id"], desc("total_minutes"))
