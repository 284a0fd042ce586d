"""Ingest store CSV dumps: strict typed loading, schema drift handling and schema validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_repeat,
    array_size,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from martwork.functions.dates import parse_iso_date
from martwork.functions.documents import (
    split_csv_fields,
    parse_csv_header,
    split_csv_lines,
    get_csv_field,
)
from martwork.functions.text import cast_if_matches
from martwork.model.landing import (
    STORE_AMOUNT_PATTERN,
    STORE_COLUMNS,
    STORE_CSV,
    STORE_INTEGER_PATTERN,
    filter_by_source,
)
from martwork.operators.joins import lookup_join
from martwork.operators.quality import FAILED_RULES, split_by_rules
from martwork.session import run_concurrently
from martwork.sources.csv_files import (
    first_line,
    write_csv_dumps,
    parse_lines,
    read_lines,
)
from martwork.sources.files import (
    join_path,
    materialize,
    scratch_folder,
    write_and_read_back,
)
from martwork.sources.tables import read_table

_EXPECTED_HEADER = ",".join(STORE_COLUMNS)
_COLUMN_RENAMES = {
    "customer": "customer_name",
    "product": "product_name",
    "status": "order_status",
}

# Staging columns, mapped to the default used when a dump lacks the column.
_STAGING_DEFAULTS = {**dict.fromkeys(STORE_COLUMNS), "is_deleted": "0"}


def land_store_dumps(landed_files: DataFrame, raw: str) -> DataFrame:
    """Write the store dumps as CSV files to ``<raw>/store_csv`` and return the landed lines."""
    folder = join_path(raw, STORE_CSV)
    write_csv_dumps(
        filter_by_source(landed_files, STORE_CSV),
        folder,
        content="payload",
        dump_id="file_id",
    )
    return read_lines(landed_files.sparkSession, folder).select("file", "line")


def load_store_dumps(spark: SparkSession, raw: str, curated: str) -> DataFrame:
    """Overwrite ``<curated>/orders`` from the CSV files under ``raw``, and return it.

    Only files with exactly the expected header are loaded; ``files`` lists each file's header and
    whether it was skipped. Every record of an accepted file is written to ``orders`` or, with its
    original line and the rules it failed, to ``rejected``.
    """
    lines = read_lines(spark, raw)
    is_header = col("line") == _EXPECTED_HEADER
    headers = lines.groupBy("file").agg(
        first_line().alias("header"),
        count_if(is_header).alias("header_lines"),
    )
    headers = headers.withColumn("is_set_aside", col("header") != _EXPECTED_HEADER)
    accepted_files = write_and_read_back(headers, join_path(curated, "files")).filter(
        ~col("is_set_aside")
    )

    records = lines.drop("place").filter((col("line") != "") & ~is_header)
    salt_key = struct("block", "line")
    records = lookup_join(
        records, accepted_files, ["file"], "left_semi", spread_by=salt_key
    )
    typed_cols = _cast_columns(signed=False)
    rules = {"field_count": col("is_malformed")} | {
        f"bad_{n}": isnull(n) for n in typed_cols
    }
    parsed = parse_lines(records, STORE_COLUMNS).withColumns(typed_cols)
    # Parse once for both outputs, retaining the raw line only for rejected records.
    rejected_line = when(greatest(*rules.values()), col("line")).alias("line")
    checked = materialize(
        parsed.select("file", rejected_line, "is_malformed", *STORE_COLUMNS)
    )
    valid, invalid = split_by_rules(checked, rules)
    orders = valid.select(*STORE_COLUMNS).withColumnsRenamed(_COLUMN_RENAMES)
    rejected = invalid.select("file", "line", FAILED_RULES).union(
        _find_repeated_headers(accepted_files)
    )
    stored_orders, _ = run_concurrently(
        spark,
        lambda: write_and_read_back(orders, join_path(curated, "orders")),
        lambda: write_and_read_back(rejected, join_path(curated, "rejected")),
    )
    return stored_orders


def stage_drifted_dumps(landed_files: DataFrame, output: str) -> DataFrame:
    """Write the records of all dumps to ``<output>/staging``, aligning their columns by name.

    Values remain unvalidated strings. Records with a different field count from their file's
    header are dropped.
    """
    records = parse_records_by_header(
        filter_by_source(landed_files, STORE_CSV), list(_STAGING_DEFAULTS)
    )
    columns = [
        when(col("positions")[name] == 0, default).otherwise(col(name)).alias(name)
        for name, default in _STAGING_DEFAULTS.items()
    ]
    return write_and_read_back(
        records.filter("fits_header").select("file_id", *columns),
        join_path(output, "staging"),
    )


def csv_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the dumps as files and return typed orders from those with the expected header."""
    folder = scratch_folder(spark, "store-dumps")
    land_store_dumps(
        read_table(spark, data_dir, "landed_files"), join_path(folder, "raw")
    )
    return load_store_dumps(
        spark, join_path(folder, "raw"), join_path(folder, "curated")
    )


def csv_drift_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the records of all dumps, tolerating missing, extra or reordered columns."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return stage_drifted_dumps(landed_files, scratch_folder(spark, "drifted-dumps"))


def csv_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns, malformed records and type errors for each dump."""
    dumps = filter_by_source(read_table(spark, data_dir, "landed_files"), STORE_CSV)
    typed_cols = _cast_columns(signed=True)

    def count_type_errors(name: str) -> Column:
        return count_if(
            col("fits_header") & isnotnull(name) & typed_cols[name].isNull()
        )

    expected_cols = lit(list(STORE_COLUMNS))
    per_dump = parse_records_by_header(dumps, list(typed_cols)).groupBy(
        "file_id", "header"
    )
    return per_dump.agg(
        array_join(array_except(expected_cols, "header"), ",").alias("missing_columns"),
        array_join(array_except("header", expected_cols), ",").alias("extra_columns"),
        count("fits_header").alias("record_count"),
        count_if(~col("fits_header")).alias("malformed_records"),
        count_type_errors("order_id").alias("bad_order_ids"),
        count_type_errors("quantity").alias("bad_quantities"),
        count_type_errors("amount").alias("bad_amounts"),
        count_type_errors("order_date").alias("bad_dates"),
    ).drop("header")


def _cast_columns(*, signed: bool) -> dict[str, Column]:
    """Return cast expressions for the non-string columns. Invalid values become null."""
    sign = "-?" if signed else ""
    return {
        "order_id": cast_if_matches("order_id", sign + STORE_INTEGER_PATTERN, "bigint"),
        "amount": cast_if_matches("amount", sign + STORE_AMOUNT_PATTERN, "double"),
        "quantity": cast_if_matches("quantity", sign + STORE_INTEGER_PATTERN, "bigint"),
        "order_date": parse_iso_date("order_date"),
    }


def parse_records_by_header(dumps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, with its position, raw line, ``columns`` and ``fits_header`` flag.

    The header is parsed once per dump. A dump without records yields one row with null fields.
    """
    positions = struct(
        *(array_position("header", name).alias(name) for name in columns)
    )
    records = (
        dumps.withColumn("header", parse_csv_header("payload"))
        .withColumn("positions", positions)
        .select(
            "*", posexplode_outer(split_csv_lines("payload")).alias("place", "line")
        )
        .withColumn("fields", split_csv_fields("line"))
    )
    return records.select(
        "file_id",
        "fetched_at",
        "place",
        "line",
        "header",
        "positions",
        (array_size("fields") == array_size("header")).alias("fits_header"),
        *(
            get_csv_field("fields", col("positions")[name]).alias(name)
            for name in columns
        ),
    )


def _find_repeated_headers(accepted_files: DataFrame) -> DataFrame:
    """Return a rejected record for each duplicate header line in a file."""
    duplicate_headers = array_repeat("header", (col("header_lines") - 1).cast("int"))
    return accepted_files.select(
        "file", explode(duplicate_headers), lit("repeated_header")
    )
