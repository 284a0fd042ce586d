"""Tests for warehouse loads across runs: incremental loads, reruns, late data and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from martwork.sources.versioned import IDS_PER_SHARD, AppendOnlyTable, VersionedTable
from martwork.warehouse import (
    customer_dimension,
    incremental,
    order_load,
    order_updates,
)
from martwork.warehouse.backfill import backfill_days, load_day
from martwork.warehouse.bookkeeping import HighWaterMark, StepLog, read_step_log
from martwork.warehouse.change_cycle import change_orders, sync_order_sales
from martwork.warehouse.daily_payments import load_daily_payments
from martwork.warehouse.dated_sales import load_city_versions, load_dated_sales
from martwork.warehouse.keyed_sales import keyed_fact_table, load_keyed_sales
from martwork.warehouse.reporting import list_superseded, query_warehouse
from martwork.warehouse.staging import STAGING_TABLE, staging_table
from martwork.warehouse.star import load_star_schema
from tests.support import (
    Stop,
    make_customer_change,
    list_parquet_files,
    make_df,
    make_order_change,
    collect_sorted_rows,
    setting,
    stopping_at,
)

SENTINEL_TIMESTAMP = datetime(2000, 1, 1)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path)


@pytest.fixture
def orders(spark):
    return lambda *rows: make_df(spark, "order_feed", rows)


@pytest.fixture
def customers(spark):
    return lambda *rows: make_df(spark, "customer_feed", rows)


def march_date(day):
    return date(2025, 3, day)


def test_high_water_marks_are_per_job_and_monotonic(spark, warehouse):
    job_mark = HighWaterMark(spark, warehouse, "ours")
    other_job_mark = HighWaterMark(spark, warehouse, "theirs")
    latest = datetime(2025, 3, 9, 2, 30, 0, 1)
    for timestamp in (latest, datetime(2025, 1, 1), None):
        job_mark.advance(timestamp)
    assert (
        job_mark.read(SENTINEL_TIMESTAMP),
        other_job_mark.read(SENTINEL_TIMESTAMP),
    ) == (latest, SENTINEL_TIMESTAMP)


def test_incremental_load_upserts_and_soft_deletes_but_skips_late_rows(
    spark, orders, warehouse
):
    first_batch = [
        make_order_change(1, 10, 2),
        make_order_change(2, 11, 3),
        make_order_change(3, 12, 4, price=-1.0),
    ]
    second_batch = [
        make_order_change(4, 10, 5, order_status="Refund"),
        make_order_change(5, 11, 6, is_deleted=1),
        make_order_change(6, 13, 4),
        make_order_change(7, None, 7),
    ]
    for changes in (
        first_batch,
        first_batch + second_batch,
        first_batch + second_batch,
    ):
        fact_df = incremental.load_sales_increment(orders(*changes), warehouse)

    actual = collect_sorted_rows(fact_df, "order_id", "order_status", "is_deleted")
    assert actual == [(10, "Refund", 0), (11, "Completed", 1)]
    assert HighWaterMark(spark, warehouse, incremental.SALES_JOB).read(
        SENTINEL_TIMESTAMP
    ) == datetime(2025, 3, 7, 12)
    assert spark.read.parquet(f"{warehouse}/staging/{incremental.SALES_JOB}").isEmpty()
    quarantine_df = spark.read.parquet(
        f"{warehouse}/quarantine/{incremental.SALES_JOB}"
    )
    failures = collect_sorted_rows(quarantine_df, "change_id", "failed_rules")
    assert failures == [(3, "negative_price"), (7, "null_order_id")]
    staging_log_df = read_step_log(spark, warehouse).filter(
        "step_name = 'stage_changes'"
    )
    assert [
        row_count
        for _, row_count in collect_sorted_rows(
            staging_log_df, "start_time", "rows_processed"
        )
    ] == [3, 3, 0]


@pytest.mark.parametrize(
    "stop", [(VersionedTable, "merge"), (HighWaterMark, "advance")]
)
def test_incremental_load_recovers_without_data_loss_or_duplicates(
    spark, orders, warehouse, stop
):
    changes = [make_order_change(1, 10, 2), make_order_change(2, None, 3)]
    with stopping_at(*stop):
        incremental.load_sales_increment(orders(*changes), warehouse)
    fact_df = incremental.load_sales_increment(
        orders(*changes, make_order_change(3, 11, 4)), warehouse
    )
    assert collect_sorted_rows(fact_df, "order_id", "total_amount") == [
        (10, 10.0),
        (11, 10.0),
    ]
    assert (
        spark.read.parquet(f"{warehouse}/quarantine/{incremental.SALES_JOB}").count()
        == 1
    )


def test_lookback_window_captures_late_change(spark, orders, warehouse):
    on_time = make_order_change(1, 10, 9)
    incremental.extract_changes(orders(on_time), warehouse)
    late = make_order_change(2, 11, 7)
    too_late = make_order_change(3, 12, 6)
    staged_df = incremental.extract_changes(
        orders(on_time, late, late, too_late), warehouse
    )
    assert collect_sorted_rows(staged_df, "change_id", "past_mark") == [
        (1, False),
        (2, False),
    ]
    assert set(collect_sorted_rows(staged_df, "new_mark")) == {
        (datetime(2025, 3, 9, 12),)
    }


def test_resumed_order_load_reruns_only_incomplete_steps(spark, orders, warehouse):
    deleted = make_order_change(3, 11, 3, is_deleted=1)
    feed_df = orders(make_order_change(1, 10, 2), make_order_change(2, 11, 2), deleted)
    with stopping_at(AppendOnlyTable, "append"):
        order_load.load_orders(feed_df, warehouse, "night")
    for _ in range(2):
        fact_df = order_load.load_orders(orders(), warehouse, "night")

    assert collect_sorted_rows(fact_df, "order_id", "total_amount") == [(10, 10.0)]
    log_df = read_step_log(spark, warehouse)
    assert collect_sorted_rows(
        log_df, "attempt", "step_name", "status", "rows_processed", "error"
    ) == [
        (1, "extract_orders", "success", 3, None),
        (1, "load_fact_table", "failed", None, "Stop: stopped on purpose"),
        (1, "remove_duplicates", "success", 2, None),
        (1, "transform_data", "success", 1, None),
        (2, "load_fact_table", "success", 1, None),
    ]


def test_committed_but_unlogged_append_is_not_repeated(orders, warehouse):
    feed_df = orders(make_order_change(1, 10, 2))
    with stopping_at(AppendOnlyTable, "append"):
        order_load.load_orders(feed_df, warehouse, "night")
    with stopping_at(StepLog, "_write"):
        order_load.load_orders(feed_df, warehouse, "night")
    assert order_load.load_orders(feed_df, warehouse, "night").count() == 1


def test_batch_replayed_under_new_id_is_marked_stale(orders, warehouse):
    order_updates.merge_order_batch(
        orders(make_order_change(1, 10, 2)), warehouse, "first"
    )
    batch_df = orders(make_order_change(2, 10, 3, price=None))
    results = [
        collect_sorted_rows(
            order_updates.merge_order_batch(batch_df, warehouse, batch_id),
            "total_amount",
            "action",
        )
        for batch_id in ("second", "second", "third")
    ]
    assert results == [[(None, "replaced")], [(None, "replaced")], [(None, "stale")]]


def test_stale_change_does_not_restore_deleted_order(orders, warehouse):
    changes = [
        make_order_change(5, 10, 2, is_deleted=1),
        make_order_change(4, 10, 9),
        make_order_change(6, 10, 1),
    ]
    active_counts = [
        order_updates.replicate_orders(orders(change), warehouse).count()
        for change in changes
    ]
    assert active_counts == [0, 0, 1]


def test_deletes_and_refunds_update_same_table_idempotently(spark, orders, warehouse):
    feed_df = orders(
        make_order_change(1, 10, 2),
        make_order_change(2, 11, 2),
        make_order_change(3, 12, 2),
    )
    deletes_df = orders(
        make_order_change(4, 10, 5, is_deleted=1),
        make_order_change(5, 12, 1, is_deleted=1),
    )
    refunds_df = make_df(
        spark, "payments", [(1, 11, 1.0, "USD", "refunded", datetime(2025, 3, 8))]
    )
    assert (
        "is_deleted"
        not in order_updates.load_original_orders(feed_df, warehouse).columns
    )
    for _ in range(2):
        order_updates.apply_delete_requests(deletes_df, warehouse)
        result_df = order_updates.apply_refunds(refunds_df, warehouse)
    assert collect_sorted_rows(
        result_df, "order_id", "order_status", "is_deleted", F.day("updated_at")
    ) == [
        (10, "Completed", 1, 5),
        (11, "Refund", 0, 8),
        (12, "Completed", 0, 2),
    ]


def test_scd2_load_preserves_surrogate_keys_and_customers_absent_from_batch(
    customers, warehouse
):
    initial_df = customers(
        make_customer_change(1, 1, 1, "Velmora"),
        make_customer_change(2, 2, 1, "Tarnwick"),
    )
    initial_keys = collect_sorted_rows(
        customer_dimension.version_customers(initial_df, warehouse, march_date(1)),
        "customer_key",
    )
    for day in (5, 5, 6):
        city_change_df = customers(make_customer_change(3, 1, 4, None))
        versions_df = customer_dimension.version_customers(
            city_change_df, warehouse, march_date(day)
        )
    assert collect_sorted_rows(
        versions_df, "customer_id", "start_date", "end_date", "is_current", "city"
    ) == [
        (1, march_date(1), march_date(5), 0, "Velmora"),
        (1, march_date(5), None, 1, None),
        (2, march_date(1), None, 1, "Tarnwick"),
    ]
    assert collect_sorted_rows(versions_df, "customer_key")[:2] == initial_keys


def test_keyed_sales_preserve_customer_version_and_recover_from_failure(
    spark, orders, customers, warehouse
):
    initial_changes = [make_order_change(1, 10, 2), make_order_change(2, 11, 2)]
    initial_customer = make_customer_change(1, 1, 1, "Velmora")
    load_keyed_sales(
        orders(*initial_changes), customers(initial_customer), warehouse, march_date(3)
    )
    sale_keys = collect_sorted_rows(
        keyed_fact_table(spark, warehouse).read(), "order_id", "sale_key"
    )

    new_changes = [
        make_order_change(3, 11, 5),
        make_order_change(4, 12, 5),
        make_order_change(5, 10, 5, customer_id=9),
    ]
    feeds = (
        orders(*initial_changes, *new_changes),
        customers(initial_customer, make_customer_change(2, 1, 4, "Tarnwick")),
    )
    with stopping_at(HighWaterMark, "advance"):
        load_keyed_sales(*feeds, warehouse, march_date(6))
    report_df = load_keyed_sales(*feeds, warehouse, march_date(6))

    assert collect_sorted_rows(report_df) == [
        ("Tarnwick", 2, 20.0),
        ("Velmora", 1, 10.0),
    ]
    *existing_keys, (_, new_key) = collect_sorted_rows(
        keyed_fact_table(spark, warehouse).read(), "order_id", "sale_key"
    )
    assert existing_keys == sale_keys and all(new_key > key for _, key in existing_keys)
    assert spark.read.parquet(f"{warehouse}/staging/keyed_sales").isEmpty()


def test_sale_keys_are_unique_across_shards(spark, orders, customers, warehouse):
    customers_df = customers(make_customer_change(1, 1, 1, "Velmora"))
    for day in (2, 3):
        changes = [
            make_order_change(day * 100 + n, day * IDS_PER_SHARD + n, day)
            for n in range(100)
        ]
        load_keyed_sales(orders(*changes), customers_df, warehouse, march_date(day))
    assert (
        len(
            set(
                collect_sorted_rows(
                    keyed_fact_table(spark, warehouse).read(), "sale_key"
                )
            )
        )
        == 200
    )


def test_star_schema_rerun_fully_overwrites_previous_run(
    spark, orders, customers, warehouse
):
    products_df = make_df(spark, "products", [(1, "Lamp", "Lighting")])
    april_order = make_order_change(1, 10, 2, created_at=datetime(2025, 4, 1))
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        for changes in (
            [april_order],
            [make_order_change(2, 11, 2), make_order_change(3, 12, 4, product_id=9)],
        ):
            customers_df = customers(
                make_customer_change(1, len(changes), 1, "Velmora", updated_at=None)
            )
            report_df = load_star_schema(
                orders(*changes), customers_df, products_df, warehouse
            )
    assert collect_sorted_rows(report_df) == [("Lamp", 1, 2, 10.0)]
    tables = ("fact_star_sales", "dim_date", "dim_customer", "dim_product")
    assert [spark.read.parquet(f"{warehouse}/{name}").count() for name in tables] == [
        2,
        3,
        1,
        1,
    ]


def test_payments_without_exchange_rate_are_quarantined(spark, orders, warehouse):
    chf_payment = (1, 10, 3.0, " chf", "captured", None)
    payment_rows = [chf_payment, chf_payment, (2, 10, 1.0, "USD", "captured", None)]
    feed_df = orders(make_order_change(1, 10, 2))
    payments_df = make_df(spark, "payments", payment_rows)
    totals_df = load_daily_payments(feed_df, payments_df, warehouse, rates={"CHF": 1.1})
    assert collect_sorted_rows(totals_df) == [(march_date(2), 1, 1, 10.0, 3.3)]
    quarantine_df = spark.read.parquet(f"{warehouse}/quarantine/payments_without_rate")
    assert collect_sorted_rows(quarantine_df, "payment_id") == [(2,)]


def test_backfill_overwrites_only_partitions_in_date_range(orders, warehouse, tmp_path):
    for day in (1, 2, 3):
        load_day(orders(make_order_change(day, day, day)), warehouse, march_date(day))
    first_partition = (
        tmp_path
        / "daily_order_changes"
        / "year_month=2025-03"
        / "change_date=2025-03-01"
    )
    files_before = list_parquet_files(first_partition)

    corrected_df = orders(
        make_order_change(2, 2, 2),
        make_order_change(8, 8, 2),
        make_order_change(9, 9, 1),
    )
    for _ in range(2):
        totals_df = backfill_days(corrected_df, warehouse, march_date(2), march_date(3))
    assert collect_sorted_rows(totals_df) == [
        (march_date(1), 1, 10.0, "daily"),
        (march_date(2), 2, 20.0, "backfill"),
    ]
    assert list_parquet_files(first_partition) == files_before


def test_staging_table_starts_empty_and_is_dropped_after_failure(spark, orders):
    spark.range(3).write.saveAsTable(STAGING_TABLE, mode="overwrite")
    feed_df = orders(make_order_change(1, 10, 2))
    with pytest.raises(Stop), staging_table(feed_df) as staging:
        assert staging.read().dtypes == feed_df.dtypes and staging.read().isEmpty()
        raise Stop
    assert not spark.catalog.tableExists(STAGING_TABLE)


def test_subsequent_order_load_appends_only_new_orders(orders, warehouse):
    monday_order = make_order_change(1, 10, 2)
    tuesday_order = make_order_change(2, 11, 3)
    with stopping_at(AppendOnlyTable, "append"):
        order_load.load_orders(orders(monday_order), warehouse, "sun")
    for run_id, changes in [
        ("mon", [monday_order]),
        ("sun", []),
        ("tue", [monday_order, tuesday_order]),
    ]:
        fact_df = order_load.load_orders(orders(*changes), warehouse, run_id)
    assert collect_sorted_rows(fact_df, "order_id") == [(10,), (11,)]


def test_scd2_load_handles_late_and_same_day_changes(customers, warehouse):
    def load_change(run_day, change_day, city):
        feed_df = customers(make_customer_change(change_day, 1, change_day, city))
        versions_df = customer_dimension.version_customers(
            feed_df, warehouse, march_date(run_day)
        )
        return collect_sorted_rows(
            versions_df, "start_date", "end_date", "city", "customer_key"
        )

    initial_history = load_change(10, 1, "Velmora")
    assert (
        load_change(11, 5, "Velmora") == load_change(12, 3, "Older") == initial_history
    )
    expired_version, current_version = load_change(13, 6, "Tarnwick")
    assert load_change(13, 7, "Ostrel") == [
        expired_version,
        (march_date(13), None, "Ostrel", current_version[3]),
    ]


def test_insert_refund_and_delete_sync_to_fact_table_exactly_once(
    spark, orders, warehouse
):
    change_orders(orders(*(make_order_change(n, n, 2) for n in (1, 2, 3))), warehouse)
    sync_order_sales(spark, warehouse, 1)
    refund = make_order_change(4, 2, 5, order_status="Refund")
    delete = make_order_change(5, 3, 5, is_deleted=1, price=99.0)
    change_orders(
        orders(refund, delete, make_order_change(6, 4, 5), make_order_change(0, 1, 1)),
        warehouse,
    )
    with stopping_at(HighWaterMark, "advance"):
        sync_order_sales(spark, warehouse, 2)
    for run_no in (2, 3):
        fact_df = sync_order_sales(spark, warehouse, run_no)
    assert collect_sorted_rows(
        fact_df, "order_id", "order_status", "total_amount", "is_deleted", "run_no"
    ) == [
        (1, "Completed", 10.0, 0, 1),
        (2, "Refund", 10.0, 0, 2),
        (3, "Completed", 10.0, 1, 2),
        (4, "Completed", 10.0, 0, 2),
    ]


def test_order_on_end_date_joins_to_next_customer_version(orders, customers, warehouse):
    city_changes = [
        make_customer_change(1, 1, 2, "Velmora"),
        make_customer_change(2, 1, 5, "Tarnwick"),
    ]
    [first_key] = collect_sorted_rows(
        load_city_versions(customers(city_changes[0]), warehouse), "customer_key"
    )
    assert (
        collect_sorted_rows(
            load_city_versions(customers(*city_changes), warehouse), "customer_key"
        )[0]
        == first_key
    )
    order_changes = [
        *(make_order_change(n, n, n) for n in (1, 2, 4, 5)),
        make_order_change(6, 6, 6, created_at=None),
    ]
    actual = collect_sorted_rows(
        load_dated_sales(orders(*order_changes), warehouse), "order_id", "city"
    )
    assert actual == [
        (1, None),
        (2, "Velmora"),
        (4, "Velmora"),
        (5, "Tarnwick"),
        (6, None),
    ]


def test_query_warehouse_reads_current_rows_and_rejects_writes(
    spark, orders, warehouse
):
    for change in (make_order_change(1, 10, 2), make_order_change(2, 10, 3, price=1.0)):
        incremental.load_sales_increment(orders(change), warehouse)
    result_df = query_warehouse(
        spark, warehouse, "SELECT '{a}', SUM(total_amount) FROM Fact_Sales;"
    )
    assert collect_sorted_rows(result_df) == [("{a}", 2.0)]
    assert not spark.catalog.tableExists("fact_sales")
    assert collect_sorted_rows(list_superseded(spark, warehouse), "table_name") == [
        ("fact_sales",)
    ]
    with pytest.raises(ParseException):
        query_warehouse(
            spark, warehouse, "INSERT INTO fact_sales SELECT * FROM fact_sales"
        )
