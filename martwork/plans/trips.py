"""Fleet delivery time and ride revenue reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from martwork.functions.numbers import rounded_ratio
from martwork.operators.ordering import asc, desc
from martwork.operators.ranking import top_position
from martwork.sources.tables import read_table


def driver_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count and mean delivery time per driver.

    Flags the fastest driver and drivers with more than two deliveries.
    """
    deliveries = _filter_by_trip_kind(
        read_table(spark, data_dir, "driver_trips"), "delivery"
    )
    driver_stats = (
        deliveries.filter(isnotnull("driver_id"))
        .groupBy("driver_id")
        .agg(*_delivery_aggregates())
    )
    top_rank = top_position(driver_stats, [asc("avg_minutes"), asc("driver_id")], 1)
    return driver_stats.withColumns(
        {
            "more_than_two": col("total_deliveries") > 2,
            "is_fastest": top_rank.isNotNull(),
        }
    )


def daily_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count and mean delivery time per day."""
    deliveries = _filter_by_trip_kind(
        read_table(spark, data_dir, "driver_trips"), "delivery"
    )
    return deliveries.groupBy("trip_date").agg(*_delivery_aggregates())


def driver_ride_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count and revenue per driver, flagging the top earner."""
    rides = _filter_by_trip_kind(read_table(spark, data_dir, "driver_trips"), "ride")
    driver_stats = (
        rides.filter(isnotnull("driver_id"))
        .groupBy("driver_id")
        .agg(*_revenue_aggregates())
    )
    top_rank = top_position(driver_stats, [desc("total_revenue"), asc("driver_id")], 1)
    return driver_stats.withColumn("is_top_earner", top_rank.isNotNull())


def city_fare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count, revenue and mean fare per city, flagging the top city by revenue."""
    rides = _filter_by_trip_kind(read_table(spark, data_dir, "driver_trips"), "ride")
    mean_fare = rounded_ratio(F.sum("ride_fare"), count("ride_fare"))
    city_stats = rides.groupBy("city").agg(
        *_revenue_aggregates(), mean_fare.alias("avg_fare")
    )
    top_rank = top_position(city_stats, [desc("total_revenue"), asc("city")], 1)
    return city_stats.withColumn("is_top_city", top_rank.isNotNull())


def _filter_by_trip_kind(trips: DataFrame, kind: str) -> DataFrame:
    return trips.filter(col("trip_kind") == kind)


def _delivery_aggregates() -> list[Column]:
    return [
        count("*").alias("total_deliveries"),
        avg("delivery_time_minutes").alias("avg_minutes"),
    ]


def _revenue_aggregates() -> list[Column]:
    return [count("*").alias("total_rides"), F.sum("ride_fare").alias("total_revenue")]
