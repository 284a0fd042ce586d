"""Tests for queries with no SQL equivalent, checked against brute force or guaranteed bounds."""

import csv
import re
from collections import Counter
from contextlib import suppress
from datetime import date
from xml.etree import ElementTree

from martwork.lake.feed_files import compact_small_files
from martwork.lake.medallion import lake_inventory
from martwork.lake.multi_source import multi_source_orders_load
from martwork.lake.reseller_orders import xml_orders_read
from martwork.plans.identity import customer_identity_dedup
from martwork.queries import all_queries
from martwork.warehouse.customer_dimension import scd2_apply_batch
from tests.support import (
    query_duckdb,
    sort_rows,
    collect_sorted_rows,
    smallest_connected,
)


def get_latest_customers(data_dir, columns, fetched_before="infinity"):
    _, rows = query_duckdb(
        data_dir,
        f"""SELECT updated_at, change_id, customer_id, {columns} FROM customer_feed
            WHERE updated_at IS NOT NULL AND fetched_at < TIMESTAMP '{fetched_before}'""",
    )
    return {row[2]: row[3:] for row in rows}


def test_identity_groups_match_brute_force_connected_components(spark, data_dir):
    customers = get_latest_customers(data_dir, "email, phone")
    customer_by_key, edges = {}, []
    for customer_id, (email, phone) in customers.items():
        # Encode emails as bytes so that lower() affects only ASCII and they never match a phone string.
        for match_key in (
            (email or "").strip(" ").encode().lower(),
            re.sub("[^0-9]", "", phone or ""),
        ):
            if match_key:
                edges.append(
                    (customer_id, customer_by_key.setdefault(match_key, customer_id))
                )
    master_ids = smallest_connected(customers, edges)
    group_sizes = Counter(master_ids.values())
    expected = [
        (customer_id, master_id, group_sizes[master_id])
        for customer_id, master_id in master_ids.items()
    ]
    assert collect_sorted_rows(customer_identity_dedup(spark, data_dir)) == sort_rows(
        expected
    )


def test_xml_orders_match_strict_parser(spark, data_dir):
    def trim_to_none(text):
        return (text or "").strip(" \t\r\n") or None

    def parse_number(text, pattern, numeric_type):
        return (
            numeric_type(text)
            if re.fullmatch(pattern, trim_to_none(text) or "")
            else None
        )

    expected = []
    files_sql = (
        "SELECT file_id, payload FROM landed_files WHERE source_system = 'reseller_xml'"
    )
    for file_id, payload in query_duckdb(data_dir, files_sql)[1]:
        try:
            orders = ElementTree.fromstring(payload or "").findall("order")
        except ElementTree.ParseError:
            continue
        for order in orders:
            customer, product, status = (
                trim_to_none(order.findtext(name))
                for name in ("customer", "product", "status")
            )
            order_id = parse_number(order.get("id"), "-?[0-9]+", int)
            amount = parse_number(
                order.findtext("amount"), r"-?[0-9]+(\.[0-9]+)?", float
            )
            expected.append((file_id, order_id, customer, product, amount, status))
    assert collect_sorted_rows(xml_orders_read(spark, data_dir)) == sort_rows(expected)


def test_second_scd2_load_expires_changed_rows_and_assigns_higher_keys(spark, data_dir):
    first_load_date = date(2025, 9, 1)
    second_load_date = date(2026, 3, 10)
    initial_customers = get_latest_customers(
        data_dir, "customer_name, city", first_load_date
    )
    expected = []
    for customer_id, current in get_latest_customers(
        data_dir, "customer_name, city"
    ).items():
        previous = initial_customers.get(customer_id)
        if previous and previous[1] == current[1]:
            expected.append((customer_id, *previous, first_load_date, None, 1))
            continue
        expected.append((customer_id, *current, second_load_date, None, 1))
        if previous:
            expected.append(
                (customer_id, *previous, first_load_date, second_load_date, 0)
            )

    versions = collect_sorted_rows(scd2_apply_batch(spark, data_dir))
    assert sort_rows(version[1:] for version in versions) == sort_rows(expected)
    keys = [version[0] for version in versions]
    start_dates = [version[4] for version in versions]
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
    assert start_dates == sorted(start_dates)


def test_inventory_reports_row_count_per_layer(spark, data_dir):
    _, orders = query_duckdb(
        data_dir, "SELECT order_status, product_name FROM shop_orders"
    )
    products = [product for status, product in orders if status == "completed"]
    inventory = collect_sorted_rows(lake_inventory(spark, data_dir))
    assert [row[:3] for row in inventory] == [
        ("bronze", "orders", len(orders)),
        ("gold", "reports", len(set(products))),
        ("silver", "orders", len(products)),
    ]
    assert all(file_count >= 1 and size_kb > 0 for *_, file_count, size_kb in inventory)


def test_compaction_preserves_data_and_writes_one_file_per_month(spark, data_dir):
    _, expected = query_duckdb(
        data_dir,
        """SELECT strftime(fetched_at, '%Y-%m'), count(*), count(DISTINCT change_id), sum(quantity),
                  count(DISTINCT fetched_at::DATE), 1
           FROM order_feed GROUP BY 1""",
    )
    assert collect_sorted_rows(compact_small_files(spark, data_dir)) == expected


def test_multi_source_orders_match_python_parsers(spark, data_dir):
    def parse_number(text, numeric_type):
        pattern = "-?[0-9]+" if numeric_type is int else r"-?[0-9]+(\.[0-9]+)?"
        is_number = (
            re.fullmatch(pattern, text or "") and abs(numeric_type(text)) < 2**63
        )
        return numeric_type(text) if is_number else None

    def parse_records(source, payload):
        if source == "store_csv":
            header, *lines = csv.reader(re.split("\r?\n", payload))
            yield from (
                dict(zip(header, line)) for line in lines if len(line) == len(header)
            )
        with suppress(ElementTree.ParseError):
            for order in (
                ElementTree.fromstring(payload) if source == "reseller_xml" else ()
            ):
                texts = {
                    "order_id": order.get("id"),
                    **{field.tag: field.text for field in order},
                }
                yield {name: (text or "").strip() for name, text in texts.items()} | {
                    "quantity": "1"
                }

    _, rows = query_duckdb(
        data_dir,
        """SELECT 'order_db', order_id, product_name, order_status, price, quantity
           FROM order_feed LEFT JOIN products USING (product_id) WHERE updated_at IS NOT NULL
           QUALIFY is_deleted IS DISTINCT FROM 1 AND
               row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
           UNION ALL
           SELECT 'shop_export', order_id, product_name, order_status, amount, quantity
           FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1""",
    )
    files_sql = "SELECT fetched_at, file_id, source_system, payload FROM landed_files"
    for _, _, source, payload in query_duckdb(data_dir, files_sql)[1]:
        for get_field in (
            record.get for record in parse_records(source, payload or "")
        ):
            measures = parse_number(get_field("amount"), float), parse_number(
                get_field("quantity"), int
            )
            order_id = parse_number(get_field("order_id"), int)
            rows.append(
                (source, order_id, get_field("product"), get_field("status"), *measures)
            )
    expected = {}
    for source, order_id, product, status, amount, quantity in rows:
        texts = (product or "", (status or "").encode().lower().decode())
        revenue = None if None in (amount, quantity) else amount * quantity
        normalized = (text.strip(" ") or "Unknown" for text in texts)
        expected.setdefault(
            (source, order_id), (source, order_id, *normalized, revenue)
        )
    actual = collect_sorted_rows(multi_source_orders_load(spark, data_dir))
    assert actual == sort_rows(row for row in expected.values() if row[1] is not None)
