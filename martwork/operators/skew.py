"""Data skew handling: detect hot keys and distribute their rows across tasks.

Keys are identified by their 64-bit hash, which works for any type, including nulls. Detection only
affects partitioning, so a false negative or false positive never changes a result.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from martwork.functions.numbers import integer_divide
from martwork.operators.ordering import Order, asc, precedes, sort_columns
from martwork.session import parallelism

DENSE_BUCKET_ROWS_PER_KEY = 4
MAX_BUCKETS = 32_768
MAX_HOT_KEYS = 10_000
MAX_SALTS = 2_048
MAX_SEGMENTS = 32_768
MIN_SEGMENT_ROWS = 256
SAMPLED_KEYS_PER_SEGMENT = 16

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def get_balanced_split_count(spark: SparkSession) -> int:
    """Return the number of splits needed for hash partitioning to load tasks roughly evenly."""
    return max(128, 4 * parallelism(spark))


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return up to ``MAX_HOT_KEYS`` hashes of keys with at least half an average task's rows.

    Map-side aggregation limits the shuffle to one small row per task and key.
    """
    max_keys = min(2 * parallelism(df.sparkSession), MAX_HOT_KEYS)
    counts = df.groupBy(xxhash64(*keys).alias("key_hash")).count()
    total_rows = counts.agg(F.sum("count")).scalar()
    return [
        row.key_hash
        for row in counts.filter(col("count") * max_keys >= total_rows).collect()
    ]


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Test if a row's key hash is in ``hashes``. One SQL string builds far faster than ``isin``."""
    hash_literals = ", ".join(f"{value}L" for value in sorted(set(hashes)))
    columns = ", ".join(f"`{key}`" for key in keys)
    return (
        expr(f"xxhash64({columns}) IN ({hash_literals})")
        if hash_literals
        else lit(False)
    )


def in_dense_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a condition matching rows to reduce map-side before a shuffle by ``keys``.

    Keys are hashed into at most ``MAX_BUCKETS`` buckets. A bucket is dense if it has over half an
    average task's rows, or more than about ``DENSE_BUCKET_ROWS_PER_KEY`` rows per key. Detection
    scans the key columns once and shuffles one row per task and bucket, rather than one per key.
    """
    spark = df.sparkSession
    key_hash = xxhash64(struct(*keys))
    bucket = pmod(key_hash, lit(min(get_balanced_split_count(spark), MAX_BUCKETS)))
    count_exprs = count("*"), approx_count_distinct(key_hash, rsd=0.2)
    bucket_stats = df.groupBy(bucket).agg(*count_exprs).collect()
    skew_threshold = sum(n_rows for _, n_rows, _ in bucket_stats) / (
        2 * parallelism(spark)
    )
    dense_buckets = [
        bucket_id
        for bucket_id, n_rows, n_keys in bucket_stats
        if n_rows > min(skew_threshold, DENSE_BUCKET_ROWS_PER_KEY * n_keys)
    ]
    return bucket.isin(dense_buckets) if dense_buckets else lit(False)


@dataclass(frozen=True)
class RangeBoundaries:
    """Range partition boundaries that split large groups into segments of similar size.

    Boundaries are embedded in query plans as literals, so segment assignment is deterministic
    across scans and task retries. There are fewer than ``MAX_SEGMENTS`` boundaries.

    Attributes:
        order: The grouping columns, followed by the sort order within a group.
        key_type: The schema of those columns.
        points: The sorted boundaries, each with its key as JSON and the hashes of its prefixes.
    """

    order: Order
    key_type: StructType
    points: Sequence[Row]

    def passes_through(self, keys: Sequence[str]) -> Column:
        """Return a condition matching rows that share these leading sort keys with a boundary."""
        if not keys:
            return lit(bool(self.points))
        return key_hash_in(
            keys, (point.prefix_hashes[len(keys) - 1] for point in self.points)
        )

    def number_segments(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's segment ID (its count of preceding boundaries) by codegen binary search."""
        key = struct(*self.key_type.names)
        is_after_boundary = isnotnull("_cut") & precedes(col("_cut"), key, self.order)
        # Exploding a single-element array stops the optimizer from inlining each step into the
        # next, which would take exponential planning time.
        next_index = explode(array(col(name) * 2 + is_after_boundary.cast("int")))
        df = df.withColumn(name, lit(0))
        for power in reversed(range(len(self.points).bit_length())):
            midpoints = self.points[2**power - 1 :: 2 ** (power + 1)]
            keys_json = lit(f"[{','.join(point.key for point in midpoints)}]")
            boundary = get(
                from_json(keys_json, ArrayType(self.key_type), _LOSSLESS_JSON_OPTIONS),
                name,
            )
            df = df.withColumn("_cut", boundary).withColumn(name, next_index)
        return df.drop("_cut")


def sample_range_boundaries(
    df: DataFrame, by: Sequence[str], order: Order, segments: int | None = None
) -> RangeBoundaries:
    """Select evenly spaced boundaries from a bounded sample of sort keys, like a range partitioner.

    A group with only one boundary is no larger than about two segments and is not split.
    """
    full_order = [*map(asc, by), *order]
    key_cols = [key.name for key in full_order]
    keys = df.select(*key_cols)
    row_count = keys.count()
    if segments is None:
        segments = min(
            get_balanced_split_count(df.sparkSession), row_count // MIN_SEGMENT_ROWS
        )
    segments = min(segments, row_count, MAX_SEGMENTS)
    if segments < 2:
        return RangeBoundaries(full_order, keys.schema, [])

    points = _select_evenly_spaced_keys(keys, full_order, row_count, segments)
    if by:
        boundary_counts = Counter(point.prefix_hashes[len(by) - 1] for point in points)
        points = [
            point
            for point in points
            if boundary_counts[point.prefix_hashes[len(by) - 1]] > 1
        ]
    return RangeBoundaries(full_order, keys.schema, points)


def _select_evenly_spaced_keys(
    keys: DataFrame, order: Order, row_count: int, segments: int
) -> list[Row]:
    """Return fewer than ``segments`` keys that split a sorted sample evenly.

    Only these keys are collected to the driver.
    """
    key_cols = keys.columns
    prefix_hashes = [
        xxhash64(*key_cols[:length]) for length in range(1, len(key_cols) + 1)
    ]
    point = struct(
        to_json(struct(*key_cols), _LOSSLESS_JSON_OPTIONS).alias("key"),
        array(*prefix_hashes).alias("prefix_hashes"),
    )
    target_size = SAMPLED_KEYS_PER_SEGMENT * segments
    sorted_sample = (
        keys.sample(fraction=min(1.0, target_size / row_count), seed=0)
        .orderBy(*sort_columns(order))
        .limit(2 * target_size)
        .agg(collect_list(point).alias("sample"))
    )
    sample_size = size("sample").cast("bigint")

    def get_boundary(index: Column) -> Column:
        return get(
            "sample", (integer_divide(index * sample_size, segments) - 1).cast("int")
        )

    boundaries = transform(sequence(lit(1), lit(segments - 1)), get_boundary)
    return sorted_sample.select(array_compact(boundaries)).first()[0]
