"""Surrogate keys, Type 2 slowly changing dimensions (SCD) and the date dimension.

An SCD Type 2 version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). Each
member has one current version, with a null ``end_date`` and ``is_current`` set to 1.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofmonth,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lpad,
    max_by,
    month,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from martwork.functions.dates import to_calendar_date, year_month
from martwork.operators.as_of import as_of_join
from martwork.operators.changes import (
    any_column_changed,
    is_newer,
    join_old_and_new,
    update_from,
)
from martwork.operators.dedup import latest_per_key
from martwork.operators.ordering import asc
from martwork.operators.skew import get_balanced_split_count
from martwork.operators.windows import SplitWindow
from martwork.sources.files import materialize

VALIDITY_SCHEMA = "start_date date, end_date date, is_current int"


def get_max_surrogate_key(df: DataFrame, surrogate: str) -> int:
    """Return the highest surrogate key in use, or 0 if there is none."""
    return df.agg(F.max(surrogate)).first()[0] or 0


def assign_consecutive_keys(
    members: DataFrame, keys: Sequence[str], surrogate: str, after: int
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``after + 1``, ordered by the unique ``keys``."""
    numbered_df = (
        SplitWindow(members, by=[], order=[*map(asc, keys)])
        .row_number(surrogate)
        .result()
    )
    return numbered_df.withColumn(surrogate, col(surrogate) + after)


def assign_unique_keys(
    members: DataFrame, keys: Sequence[str], surrogate: str, after: int
) -> DataFrame:
    """Assign unique surrogate keys greater than ``after`` in a single pass. Keys may have gaps.

    Members are hash-bucketed by key, and each bucket is numbered with a stride equal to the bucket
    count. Unlike ``monotonically_increasing_id``, this is deterministic across task retries.
    """
    n_buckets = get_balanced_split_count(members.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return members.withColumn(surrogate, row_index * n_buckets + bucket + (after + 1))


def upsert_preserving_surrogate_keys(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    surrogate: str,
    generate_key: Callable[[Column], Column],
) -> DataFrame:
    """Upsert rows in one shuffle, preserving the surrogate keys of existing rows.

    Both inputs must have one row per key. Only inserted rows are numbered, from 1 and by hash
    bucket as in ``assign_unique_keys``. ``generate_key`` maps each number to an unused surrogate key.
    """
    n_buckets = get_balanced_split_count(stored.sparkSession)
    is_key_missing = isnull(surrogate)
    values = struct(
        *(name for name in stored.columns if name not in (*keys, surrogate))
    )
    merged_df = (
        stored.union(batch.withColumn(surrogate, lit(None)).select(*stored.columns))
        .withColumn("_lane", pmod(xxhash64(*keys), lit(n_buckets)))
        .repartition("_lane")
        .groupBy("_lane", *keys)
        .agg(
            F.max(surrogate).alias(surrogate),
            max_by(values, is_key_missing).alias("_values"),
        )
    )
    running_insert_count = count_if(is_key_missing).over(
        Window.partitionBy("_lane").orderBy(*keys)
    )
    seq_number = (running_insert_count - 1) * n_buckets + col("_lane") + 1
    return merged_df.select(
        coalesce(surrogate, generate_key(seq_number)).alias(surrogate),
        *keys,
        "_values.*",
    )


def apply_scd2_changes(
    dimension: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    as_of: date,
    surrogate: str,
    after: int,
) -> DataFrame:
    """Expire each changed member's current version and insert a new one effective on ``as_of``.

    ``changes`` must have one row per key. New versions get surrogate keys greater than ``after``.
    The job fails if a change predates the start of the member's current version.
    """
    effective_date = lit(as_of)
    out_of_order_error = raise_error(
        lit(f"A version that started after {as_of} cannot end that day")
    )
    assignments = {
        "end_date": when(
            col("start_date") > effective_date, out_of_order_error
        ).otherwise(effective_date),
        "is_current": lit(0),
    }
    updated_df = update_from(
        dimension, changes.select(*keys), keys, col("is_current") == 1, assignments
    )
    new_versions = assign_unique_keys(changes, keys, surrogate, after).withColumns(
        {
            "start_date": effective_date,
            "end_date": lit(None).cast("date"),
            "is_current": lit(1),
        }
    )
    return updated_df.unionByName(new_versions.select(*dimension.columns))


def plan_scd2_changes(
    dimension: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    tracked: Sequence[str],
    version: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Return source rows, one per key, that are new or newer than the current dimension row.

    Each row gets an ``action``. New or changed members get ``open`` (insert a version), or
    ``replace`` if their current version starts on ``as_of``. Unchanged members get ``note``, which
    updates only the ``version`` columns so that late-arriving older changes are detected as stale.
    """
    current_df = dimension.filter(col("is_current") == 1)
    pairs = join_old_and_new(
        current_df.select(*keys, *tracked, *version, "start_date"),
        source,
        keys,
        "right",
    )
    action = (
        when(isnotnull("old") & ~any_column_changed(tracked), "note")
        .when(col("old.start_date") == as_of, "replace")
        .otherwise("open")
    )
    newer_df = pairs.filter(isnull("old") | is_newer(version))
    return materialize(newer_df.select(*keys, "new.*", action.alias("action")))


def apply_changes(
    dimension: DataFrame,
    planned: DataFrame,
    keys: Sequence[str],
    *,
    version: Sequence[str],
    as_of: date,
    surrogate: str,
    after: int,
) -> DataFrame:
    """Apply the output of ``plan_scd2_changes`` to the dimension.

    Replaced versions keep their surrogate keys, so references from fact tables remain valid.
    """
    is_replaced = col("source.action") == "replace"
    assignments = {
        name: when(is_replaced | (name in version), col("source")[name]).otherwise(
            col(name)
        )
        for name in planned.columns
        if name not in (*keys, "action")
    }
    is_new_version = col("action") == "open"
    is_current = col("is_current") == 1
    updated_df = update_from(
        dimension, planned.filter(~is_new_version), keys, is_current, assignments
    )
    new_versions = planned.filter(is_new_version)
    return apply_scd2_changes(
        updated_df, new_versions, keys, as_of=as_of, surrogate=surrogate, after=after
    )


def lookup_version_as_of(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], *, day: str, row_id: str
) -> DataFrame:
    """Add a ``version`` struct with the dimension version valid on each row's ``day``, or null.

    If one version ends on the day the next one starts, the newer version is used.
    """
    joined_df = as_of_join(
        df,
        dimension,
        keys,
        fact_order=(day, row_id),
        version_order=("start_date", "is_current"),
    )
    is_expired = col("version.end_date") <= col(day)
    return joined_df.withColumn(
        "version", when(is_expired, None).otherwise(col("version"))
    )


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Rebuild SCD Type 2 history from a change feed. ``version[0]`` must be the change timestamp.

    Only the last change per member and calendar day is kept, which bounds the size of each window
    partition regardless of how many changes a member has.
    """
    dated_changes = changes.withColumn(
        "start_date", to_calendar_date(version[0])
    ).dropna(subset="start_date")
    daily_changes = latest_per_key(dated_changes, [*keys, "start_date"], version).drop(
        *version
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    state = struct(*tracked)
    flagged_df = daily_changes.withColumn(
        "_opens", ~state.eqNullSafe(lag(state).over(window))
    )
    return (
        flagged_df.filter("_opens")
        .drop("_opens")
        .withColumn("end_date", lead("start_date").over(window))
        .withColumn("is_current", isnull("end_date").cast("int"))
    )


def build_date_dimension(df: DataFrame, time_column: str) -> DataFrame:
    """Build a date dimension covering every day from the earliest to the latest ``time_column``."""
    dates = df.agg(
        sequence(
            to_calendar_date(F.min(time_column)), to_calendar_date(F.max(time_column))
        ).alias("days")
    )
    return dates.select(explode("days").alias("date_id")).select(
        "date_id",
        year("date_id").alias("year"),
        month("date_id").alias("month"),
        dayofmonth("date_id").alias("day"),
        lpad(month("date_id").cast("string"), 2, "0").alias("month_text"),
        year_month("date_id").alias("year_month"),
    )
