"""Tests for the side outputs of lake jobs, including that reruns overwrite them."""

import json
from datetime import date, datetime

import pytest

from martwork.lake.countries import load_country_layers
from martwork.lake.gold_refresh import rebuild_gold, refresh_gold
from martwork.lake.medallion import load_medallion
from martwork.lake.multi_source import load_all_orders
from martwork.lake.order_analytics import load_order_analytics, region_revenue_sql
from martwork.lake.reseller_orders import load_reseller_orders
from martwork.lake.sales_cleaning import publish_clean_sales, screen_orders
from martwork.lake.store_dumps import land_store_dumps, load_store_dumps
from martwork.lake.timestamps import DateParseError, load_timed_orders
from martwork.sources.csv_files import read_csv
from martwork.sources.tables import read_table
from tests.awkward_tables import STORE_HEADER
from tests.support import (
    make_df,
    make_order_change,
    collect_sorted_rows,
    setting,
    write_tables,
)


def read_stored_table(spark, base_dir, table_name):
    return spark.read.parquet(str(base_dir / table_name))


def make_landing_df(spark, source_system, *responses):
    """Build landed-file rows from (status code, payload) pairs, with consecutive fetch dates."""
    rows = [
        (file_id, source_system, datetime(2025, 3, file_id), *response)
        for file_id, response in enumerate(responses, start=1)
    ]
    return make_df(spark, "landed_files", rows)


def test_published_sales_match_across_formats_without_row_loss(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        sales_df = publish_clean_sales(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), sales_df.schema)
    ) == collect_sorted_rows(sales_df)
    quarantined_count = read_stored_table(spark, tmp_path, "unreadable_dates").count()
    assert (
        sales_df.count() + quarantined_count
        == read_table(spark, awkward_dir, "shop_orders").count()
    )
    name_nulls_df = read_stored_table(spark, tmp_path, "null_counts").filter(
        "column_name = 'customer_name'"
    )
    null_counts = dict(collect_sorted_rows(name_nulls_df, "stage", "null_count"))
    assert null_counts["raw"] > 0 and null_counts["cleaned"] == 0


def test_duplicate_of_invalid_order_is_also_quarantined(spark, tmp_path):
    orders = [
        (1, 10, -1.0),
        (2, 10, 1.0),
        (3, None, -1.0),
        (4, None, None),
        (5, 11, 0.0),
    ]
    rows = [
        dict(zip(("row_no", "order_id", "amount"), order, strict=True))
        for order in orders
    ]
    quarantine_df = screen_orders(make_df(spark, "shop_orders", rows), str(tmp_path))
    assert collect_sorted_rows(quarantine_df, "row_no", "failed_rules") == [
        (1, "negative_amount"),
        (2, "duplicate_order_id"),
        (3, "null_order_id,negative_amount"),
        (4, "null_order_id"),
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path, "good"), "row_no"
    ) == [(5,)]
    counts = dict(
        collect_sorted_rows(read_stored_table(spark, tmp_path, "rule_counts"))
    )
    assert counts == {"null_order_id": 2, "duplicate_order_id": 1, "negative_amount": 2}


def test_loaded_orders_are_queryable_with_custom_sql(spark, sample_dir):
    result_df = region_revenue_sql(
        spark, sample_dir, "SELECT COUNT(*) FROM martwork_shop_orders"
    )
    assert result_df.first()[0] == read_table(spark, sample_dir, "shop_orders").count()


def test_every_record_in_accepted_dump_is_loaded_or_rejected(spark, tmp_path):
    # Synthetic records, most of them intentionally malformed.
    valid_line = '1," Jo, ""B""",,c,2.50,3,2025-01-02,done'
    lines = [
        STORE_HEADER,
        valid_line,
        "",
        valid_line,
        "x,a,b,c,-1,3,2025-01-02,done",
        " ",
        STORE_HEADER,
    ]
    dumps_df = make_landing_df(
        spark, "store_csv", (None, "\r\n".join(lines)), (None, f"other\n{valid_line}")
    )
    for _ in range(2):
        land_store_dumps(dumps_df, str(tmp_path / "raw"))
        orders_df = load_store_dumps(spark, str(tmp_path / "raw"), str(tmp_path))
    assert (
        collect_sorted_rows(orders_df)
        == [(1, ' Jo, "B"', None, "c", 2.5, 3, date(2025, 1, 2), "done")] * 2
    )
    rejected = dict(
        collect_sorted_rows(
            read_stored_table(spark, tmp_path, "rejected"), "line", "failed_rules"
        )
    )
    assert rejected.keys() == set(lines[4:])
    assert rejected[lines[4]] == "bad_order_id,bad_amount"
    headers = collect_sorted_rows(
        read_stored_table(spark, tmp_path, "files"), "header", "is_set_aside"
    )
    assert headers == [(STORE_HEADER, False), ("other", True)]


def test_header_validation_uses_first_line_when_dump_spans_partitions(spark, tmp_path):
    records = [f"{order_id},a,b,c,1,1,2025-01-02,done" for order_id in range(500)]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "used.csv").write_text("\n".join([STORE_HEADER, *records]))
    (tmp_path / "raw" / "unused.csv").write_text(
        "\n".join(["other", STORE_HEADER, *records])
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        orders_df = load_store_dumps(
            spark, str(tmp_path / "raw"), str(tmp_path / "curated")
        )
    assert collect_sorted_rows(orders_df, "order_id") == [
        (order_id,) for order_id in range(500)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_revenue_is_summed_exactly(spark, tmp_path, ansi):
    sale = {"order_id": 1, "quantity": 1, "order_status": "completed"}
    amounts = [
        ("East", 1e12),
        ("East", 1.0),
        ("West", -0.01),
        ("West", 0.0),
        ("None", None),
    ]
    rows = [
        sale | {"sales_region": region, "amount": amount} for region, amount in amounts
    ]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        actual = collect_sorted_rows(
            region_revenue_sql(spark, write_tables(tmp_path, {"shop_orders": rows}))
        )
    expected_east = ("East", 2, 1_000_000_000_001.0, 500_000_000_000.5)
    assert actual == [expected_east, ("None", 1, None, None), ("West", 2, -0.01, -0.01)]


def test_byte_order_mark_causes_header_mismatch(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for order_id, (bom, eol) in enumerate(
        [("", ""), ("", "\n"), ("\ufeff", ""), ("\ufeff", "\r\n")]
    ):
        text = f"{bom}{STORE_HEADER}\n{order_id},é,b,c,1,1,2025-01-02,done{eol}"
        (tmp_path / "raw" / f"{order_id}.csv").write_bytes(text.encode())
    orders_df = load_store_dumps(
        spark, str(tmp_path / "raw"), str(tmp_path / "curated")
    )
    assert collect_sorted_rows(orders_df, "order_id") == [(0,), (1,)]


def test_failed_strict_load_reports_invalid_value_and_preserves_output(spark, tmp_path):
    def load(order_date):
        orders_df = make_df(
            spark,
            "shop_orders",
            [{"row_no": 1, "order_date": order_date}, {"row_no": 2}],
        )
        load_timed_orders(orders_df, str(tmp_path), datetime(2025, 3, 9, 2, 30, 0, 7))

    load("2025-01-02")
    with pytest.raises(DateParseError, match="02/01/2025"):
        load("02/01/2025")
    actual = collect_sorted_rows(
        read_stored_table(spark, tmp_path, "timed_orders"), "date_state", "processed_at"
    )
    assert actual == [("missing", "2025-03-09 02:30:00"), ("ok", "2025-03-09 02:30:00")]


def test_every_multi_source_record_is_loaded_audited_or_quarantined(spark, tmp_path):
    changes = [
        make_order_change(1, 1, 2),
        make_order_change(2, 1, 3, price=1.0),
        make_order_change(3, None, 3),
    ]
    changes += [make_order_change(4, 2, 2), make_order_change(5, 2, 3, is_deleted=1)]
    csv_payload = "status,order_id,amount,quantity\n DONÉ ,1,-2.5,2\nlater,1,1,1\nshort\nx,one,1,1"
    xml_payload = '<batch><order id="1"><product>A&amp;B</product><amount>3</amount></order></batch>'
    xml_files_df = make_landing_df(
        spark, "reseller_xml", (None, xml_payload[:-2]), (None, xml_payload)
    )
    orders_df = load_all_orders(
        make_df(spark, "order_feed", changes),
        make_df(spark, "products", [(1, " Lamp ", None)]),
        make_df(
            spark, "shop_orders", [{"row_no": 1, "order_id": 1, "order_status": " "}]
        ),
        make_landing_df(spark, "store_csv", (None, csv_payload)).union(xml_files_df),
        str(tmp_path),
    )
    assert collect_sorted_rows(orders_df.drop("processed_at")) == [
        ("order_db", 1, "Lamp", "completed", 2.0),
        ("reseller_xml", 1, "A&B", "Unknown", 3.0),
        ("shop_export", 1, "Unknown", "Unknown", None),
        ("store_csv", 1, "Unknown", "donÉ", -5.0),
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path, "quarantine/all_orders"),
        "source_system",
        "reason",
    ) == [
        ("order_db", "null_order_id"),
        ("reseller_xml", "malformed_file"),
        ("store_csv", "field_count"),
        ("store_csv", "null_order_id"),
    ]
    counts = [
        row[1:]
        for row in collect_sorted_rows(
            read_stored_table(spark, tmp_path, "audit/all_orders")
        )
    ]
    assert counts == [(4, 1), (1, 1), (1, 1), (2, 1)]
