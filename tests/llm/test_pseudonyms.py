"""Tests for PII pseudonymization. All names, numbers and credentials here are synthetic."""

import hmac
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from martwork.llm import queries
from martwork.llm.entities import GIVEN_NAMES
from martwork.llm.pseudonyms import assign_surrogates, pseudonymize
from martwork.llm.surrogates import hmac_sha256, generate_surrogate
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_rows

KEY = "made-up key"
FORMATS = {
    "jo.doe7@mail.example.com": (
        "email",
        r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com",
    ),
    "JO.DOE7@MAIL.EXAMPLE.COM": (
        "email",
        r"[A-Z]{2}\.[A-Z]{3}\d@[A-Z]{4}\.[A-Z]{7}\.COM",
    ),
    "почта@пример.рф": ("email", r"[а-я]{5}@[а-я]{6}\.рф"),
    "+1 (202) 555-0143": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "202.555.0143": ("phone", r"\d{3}\.\d{3}\.\d{4}"),
    "+49 30 5550 1234": ("phone", r"\+49 \d\d \d{4} \d{4}"),
    "192.0.2.17": ("ip_address", r"(1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.[1-9]\d"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "4111111111111111": ("card", r"4\d{15}"),
    "000-12-3456": ("national_id", r"\d{3}-\d\d-\d{4}"),
    "DE00 1234 5678 9012 3456 78": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
}
TEXTS_WITH_NAMES = [
    "Maria Schmidt met Dr. Okafor. Later Schmidt thanked John F. O'Neil-Day, and Maria left.",
    "Анна Петрова и Иван Петров. Ελένη Παπαδοπούλου.",
    'api_key = "00ff00ff00ff00ff00ff" and Bearer madeUp0Token1234',
]
PII_FREE_TEXT = "Version 3.14.15 of 2024-01-31, pi 3.14159265358979, 1.2.3.4.5, key: internationalization"
MENTIONS = [f"See {mention}, now." for mention in FORMATS]
PII_FREE_ROWS = [*edge_case_rows(), (50, PII_FREE_TEXT)]
ROWS = [
    *enumerate(MENTIONS + TEXTS_WITH_NAMES),
    *[(None, MENTIONS[0])] * 2,
    (50, MENTIONS[3]),
    *PII_FREE_ROWS,
]


@pytest.fixture(scope="module")
def rewritten(spark):
    return pseudonymize(documents(spark, ROWS), KEY).collect()


def test_surrogates_preserve_kind_and_format(rewritten):
    by_id = {row.doc_id: row for row in rewritten}
    normalized = []
    for doc_id, (mention, (kind, pattern)) in enumerate(FORMATS.items()):
        [replacement] = by_id[doc_id].replacements
        assert replacement.kind == kind and re.fullmatch(pattern, replacement.surrogate)
        assert (
            by_id[doc_id].text
            == f"See {replacement.surrogate}, now."
            != f"See {mention}, now."
        )
        normalized.append(re.sub(r"\W", "", replacement.surrogate.lower()))
    assert (normalized[0], normalized[3], normalized[7]) == (
        normalized[1],
        "1" + normalized[4],
        normalized[8],
    )
    luhn_terms = (int(digit) * (2 - i % 2) for i, digit in enumerate(normalized[7]))
    assert sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    texts = {row.doc_id: row.text for row in rewritten}
    latin, non_latin, secrets = (texts[len(MENTIONS) + i] for i in range(3))
    pattern = r"(\w+) (\w+) met Dr\. (\w+)\. Later \2 thanked (\w+) F\. (\w'\w+-\w+), and \1 left\."
    female_name, surname, doctor_name, male_name, compound_surname = re.fullmatch(
        pattern, latin
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert not [
        name
        for name in (female_name, surname, doctor_name, male_name, compound_surname)
        if name in TEXTS_WITH_NAMES[0]
    ]
    name_match = re.fullmatch(
        r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов\. (\w+) [Α-Ω][α-ω]+ου\.", non_latin
    )
    groups = [("Cyrillic", "female"), ("Cyrillic", "male"), ("Greek", "female")]
    assert all(
        name in GIVEN_NAMES[group] for name, group in zip(name_match.groups(), groups)
    )
    assert re.fullmatch(r'api_key = "(\d\d[a-f]{2}){5}" and Bearer \w{16}', secrets)
    assert "00ff00ff" not in secrets and "madeUp" not in secrets


def test_pii_free_rows_are_unchanged_and_duplicates_get_same_surrogates(rewritten):
    assert len(rewritten) == len(ROWS)
    assert Counter(row[:2] for row in rewritten if not row.replacements) == Counter(
        PII_FREE_ROWS
    )
    changed_text_counts = Counter(row.text for row in rewritten if row.replacements)
    assert sorted(changed_text_counts.values())[-3:] == [1, 2, 3]


def test_surrogates_are_unique_and_exclude_originals_despite_collisions(spark):
    names = [consonant + vowel for consonant in "bcdfghklmnpr" for vowel in "aeiou"]
    entities_df = make_df(
        spark, "kind string, entity string", [("surname", name) for name in names * 2]
    )
    assignments = collect_sorted_rows(
        assign_surrogates(entities_df, KEY), "entity", "surrogate"
    )
    assert [entity for entity, _ in assignments] == names
    assert len({surrogate for _, surrogate in assignments} - set(names)) == len(names)


def test_surrogates_depend_on_hmac_key(spark):
    kind = lit("phone")
    entity = lit("2025550143")
    keys = (KEY, KEY, "other" * 20)
    digests = [hmac_sha256(lit("é"), key) for key in keys]
    row = (
        spark.range(1)
        .select(*(generate_surrogate(kind, entity, key, 0) for key in keys), *digests)
        .first()
    )
    assert row[0] == row[1] != row[2]
    assert list(row[3:]) == [
        hmac.digest(key.encode(), "é".encode(), "sha256").hex() for key in keys
    ]


def test_preserves_other_columns_and_uses_no_python_udfs(spark, assert_native):
    df = documents(spark, [(1, MENTIONS[0])])
    result = pseudonymize(df, KEY)
    assert_preserves_columns(result, df)
    assert_native(result)


def test_empty_input_produces_no_rows(spark):
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_replaces_all_pii_in_sample_documents(spark, sample_dir):
    pii_pattern = re.compile(
        r"\w+@[\w.]+\w|\d{16}|(?:\d+\.){3}\d+|\(\d{3}\) \d{3}-\d{4}|[\da-fA-F]{40}"
    )
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    actual = dict(
        collect_sorted_rows(
            queries.pseudonymized_documents(spark, sample_dir), "doc_id", "text"
        )
    )
    originals = {
        value for text in texts.values() for value in pii_pattern.findall(text)
    }
    assert originals and not originals & set(
        pii_pattern.findall("\n".join(actual.values()))
    )
    assert all(
        (actual[doc_id] == text) == (not pii_pattern.search(text))
        for doc_id, text in texts.items()
    )
