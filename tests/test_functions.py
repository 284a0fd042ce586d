"""Tests for column expressions, checked against exact arithmetic and Python's standard parsers.

All documents are synthetic, and many are intentionally malformed.
"""

import csv
import io
import json
import math
from contextlib import suppress
from datetime import date, datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, lit, transform

from martwork.functions import dates, documents, nested, numbers, text
from tests.support import make_df

fast_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def evaluate_column(spark, schema, rows, column):
    return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]


def evaluate_on_texts(spark, texts, column):
    return evaluate_column(spark, "text string", [(value,) for value in texts], column)


def test_sum_money_is_exact(spark):
    amounts_df = make_df(spark, "amount double", [(0.1,)] * 3 + [(None,)])
    assert amounts_df.agg(numbers.sum_money("amount")).first()[0] == 0.3


def test_rounded_ratio_supports_half_up_and_half_even(spark):
    pairs = [(a, b) for a in (*range(-30, 31), 203, 2**62) for b in (-8, 3, 8, 200)]
    exact = [Fraction(a, b) * 100 for a, b in pairs]
    half_up = [
        (1 if value > 0 else -1) * math.floor(abs(value) + Fraction(1, 2))
        for value in exact
    ]
    for half_even, hundredths in ((False, half_up), (True, map(round, exact))):
        ratio = numbers.rounded_ratio("a", "b", half_even=half_even)
        assert evaluate_column(spark, "a long, b long", pairs, ratio) == [
            n / 100 for n in hundredths
        ]


def test_rounded_percent_is_null_for_zero_denominator_or_null_input(spark):
    rows = [(1, 0), (None, 4), (1, 800), (-2, 3)]
    percent = numbers.rounded_percent("a", "b")
    assert evaluate_column(spark, "a long, b long", rows, percent) == [
        None,
        None,
        0.13,
        -66.67,
    ]


def test_rounded_density_uses_decimal_value_of_area(spark):
    rows = [(1001, 1.6), (3, 1.6), (5, 0.0), (1, 1e-9), (10**18, 1e16)]
    density = numbers.rounded_density("a", "b")
    assert evaluate_column(spark, "a long, b double", rows, density) == [
        625.62,
        1.88,
        None,
        1e9,
        100.0,
    ]


def test_compare_to_mean_is_exact_beyond_double_precision(spark):
    large = 2**60
    rows = [(v, total, 3) for v in range(-3, 4) for total in range(-7, 8)] + [
        (large, 3 * large + 1, 3)
    ]
    expected = [(v * count > total) - (v * count < total) for v, total, count in rows]
    rows += [(None, 1, 1), (1, None, 0)]
    comparison = numbers.compare_to_mean("v", "total", "n")
    assert evaluate_column(spark, "v long, total long, n long", rows, comparison) == [
        *expected,
        None,
        None,
    ]


def test_bucketize_lower_bounds_are_inclusive(spark):
    label = numbers.bucketize("n", {"medium": 10, "large": 100}, below="small")
    rows = [(9,), (10,), (100,), (None,)]
    assert evaluate_column(spark, "n long", rows, label) == [
        "small",
        "medium",
        "large",
        None,
    ]


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01T00",
        "2025",
        None,
    ]
    assert evaluate_on_texts(spark, texts, dates.parse_iso_date("text")) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_timestamps_in_dst_gap_do_not_shift(spark):
    gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    hour = dates.truncate_to_hour("t")
    round_trip = dates.utc_to_ntz(dates.ntz_to_utc("t"))
    assert evaluate_column(spark, "t timestamp_ntz", [(gap_timestamp,)], hour) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate_column(
        spark, "t timestamp_ntz", [(gap_timestamp,)], round_trip
    ) == [gap_timestamp]


def test_ascii_ilike_ignores_ascii_case_only(spark):
    kelvin_sign = "\N{KELVIN SIGN}"
    texts = ["Kim", "kim", f"{kelvin_sign}im", None]
    assert evaluate_on_texts(spark, texts, text.ascii_ilike("text", "K%")) == [
        True,
        True,
        False,
        None,
    ]


def test_parse_json_records_requires_single_well_formed_array(spark):
    valid = [' [{"n": 1}, {}] ', "[]"]
    invalid = [
        '{"n": 1}',
        '[{"n": 1}',
        "[] []",
        "[]}",
        "[{'n': 1}]",
        '[{"n": 1},]',
        "",
        None,
    ]
    invalid += ['[{"n": 1}],"page":2', '[],"records":[{}]', '[{}],"seal":"x"}']
    sizes = array_size(documents.parse_json_records("text", "n int"))
    assert evaluate_on_texts(spark, valid + invalid, sizes) == [
        2,
        0,
        *[None] * len(invalid),
    ]


def test_parse_json_records_matches_python_on_single_character_deletions(spark):
    def count_records(document):
        with suppress(ValueError):
            return len(json.loads(document))

    valid_json = (
        '[{"n": 1, "list": [null, "a"], "other": {"b": true}}, {"n": null, "list": []}]'
    )
    mutations = [
        valid_json[:index] + valid_json[index + 1 :] for index in range(len(valid_json))
    ]
    sizes = array_size(
        documents.parse_json_records("text", "n int, list array<string>")
    )
    assert evaluate_on_texts(spark, mutations, sizes) == [
        count_records(document) for document in mutations
    ]


def test_first_key_follows_document_order(spark):
    record = documents.parse_json_records("text", "codes map<string, string>")[0]
    texts = ['[{"codes": {"Z": {}, "A": {}}}]', '[{"codes": {}}]', "[{}]"]
    assert evaluate_on_texts(spark, texts, nested.first_key(record["codes"], "-")) == [
        "Z",
        "-",
        "-",
    ]


def test_parse_xml_records_requires_single_well_formed_document(spark):
    valid = [
        "<b><o/><o/></b>",
        '<?xml version="1.0"?><!DOCTYPE b><b><o/></b>\n',
        "<b/>",
    ]
    invalid = [
        "<b><o/>",
        "<b/>junk",
        "<b/><b/>",
        "<other><o/></other>",
        "<b>&</b>",
        "",
        None,
    ]
    sizes = array_size(documents.parse_xml_records("text", "b", "o", "_id string"))
    assert evaluate_on_texts(spark, valid + invalid, sizes) == [
        2,
        1,
        0,
        *[None] * len(invalid),
    ]


def test_parse_xml_records_supports_prologs_and_internal_entities(spark):
    nested_entities = '<!ENTITY d "&c; ]>"><!-- <!ENTITY c "no"> --><!ENTITY c \'A&amp;B\'><!ENTITY e "&d;">'
    xml_bomb = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 1000}">' for n in range(4))
    cases = {
        '<!DOCTYPE b [<!ENTITY c "Acme">]><b><o><n>&c;</n></o></b>': "Acme",
        "<!-- note --><?app x?><!DOCTYPE b SYSTEM 'a>b'><b><o><n>x</n></o></b><!-- end -->": "x",
        f"<!DOCTYPE b [{nested_entities}]><b><o><n>&e;<![CDATA[&c;]]></n></o></b>": "A&B ]>&c;",
        '<!DOCTYPE b [<!ENTITY c SYSTEM "file:///made-up">]><b><o><n>&c;</n></o></b>': None,
        f'<!DOCTYPE b [<!ENTITY e0 "x">{xml_bomb}]><b><o><n>&e4;</n></o></b>': None,
        "<b><o><n>x</n></o></b><seal>x</seal></all>": None,
    }
    name = documents.parse_xml_records("text", "b", "o", "n string")[0]["n"]
    assert evaluate_on_texts(spark, cases, name) == list(cases.values())


def test_timestamp_parse_and_format_round_trip_including_dst_gap(spark):
    valid = ["2025-03-09 02:30:00", "0001-01-01 00:00:00", "9999-12-31 23:59:59"]
    invalid = [
        "2025-02-29",
        "2025-01-01 24:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01 ",
        "",
        None,
    ]
    formatted = dates.format_timestamp(dates.parse_timestamp("text"))
    expected = [*valid, "2024-02-29 00:00:00", *[None] * len(invalid)]
    assert (
        evaluate_on_texts(spark, [*valid, "2024-02-29", *invalid], formatted)
        == expected
    )


@fast_settings
@given(
    st.lists(
        st.lists(st.text(' a,"\\é', max_size=5), min_size=2, max_size=4), min_size=20
    )
)
def test_csv_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = documents.split_csv_fields("text")
    values = transform(
        fields, lambda _, index: documents.get_csv_field(fields, index + 1)
    )
    expected = [[value or None for value in record] for record in records]
    assert evaluate_on_texts(spark, buffer.getvalue().splitlines(), values) == expected


def test_large_quoted_csv_field_is_not_truncated(spark):
    value = 'a,"' * 200_000
    line = '1,"' + value.replace('"', '""') + '"'
    second_field = documents.get_csv_field(documents.split_csv_fields("text"), lit(2))
    assert evaluate_on_texts(spark, [line], second_field) == [value]
