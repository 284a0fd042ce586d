"""Parsers for JSON, XML and CSV documents stored in string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    from_json,
    from_xml,
    get,
    json_object_keys,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from martwork.functions import ColumnOrName, as_column
from martwork.functions.text import empty_as_null

# Spark returns partial results for malformed input and only flags it in the corrupt record column.
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "faulty"}
_STRICT_JSON_OPTIONS = {
    **_CORRUPT_RECORD_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_DECLARATION = (
    r"""<\?xml(?:\s+(?:version|encoding|standalone)\s*=\s*["'][\w.-]+["'])+\s*\?>"""
)
_XML_COMMENT_OR_PI = (
    r"<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)\s)(?:[^?]++|\?(?!>))*+\?>"
)
_XML_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_XML_INTERNAL_SUBSET = rf"""\[(?:{_XML_COMMENT_OR_PI}|{_XML_QUOTED}|[^\]"'])*+\]\s*+"""
_XML_DOCTYPE = rf"""<!DOCTYPE(?:{_XML_QUOTED}|[^>\["'])*+(?:{_XML_INTERNAL_SUBSET})?>"""
_XML_PROLOG = (
    rf"\A﻿?(?:{_XML_DECLARATION})?(?:\s++|{_XML_COMMENT_OR_PI})*+(?:{_XML_DOCTYPE})?"
)
_XML_ENTITY = rf"{_XML_COMMENT_OR_PI}|<!ENTITY\s++([^\s%]++)\s++({_XML_QUOTED})\s*+>"
_CDATA_BOUNDARY = r"(?=<!\[CDATA\[)|(?<=\]\]>)"
_MAX_ENTITY_EXPANSION = 64 << 20
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+),'


def parse_json_records(document: ColumnOrName, record_schema: str) -> Column:
    """Parse a JSON array of objects using the DDL string ``record_schema``.

    Returns null unless the entire input is one well-formed array that matches the schema. Spark
    accepts a single object as an array and ignores trailing content, so the input is wrapped in an
    envelope, which must end with the input's checksum and contain no extra keys.
    """
    document = as_column(document)
    checksum = md5(document)
    envelope = concat(
        lit('{"records":'), document, lit(',"seal":"'), checksum, lit('"}')
    )
    schema = f"records array<struct<{record_schema}>>, seal string, faulty string"

    def extract_records(parsed: Column) -> Column:
        return when(array_size(json_object_keys(envelope)) == 2, parsed["records"])

    return _unwrap_if_valid(
        from_json(envelope, schema, _STRICT_JSON_OPTIONS), checksum, extract_records
    )


def parse_xml_records(
    document: ColumnOrName, root_tag: str, row_tag: str, record_schema: str
) -> Column:
    """Parse the ``row_tag`` elements under ``root_tag`` using the DDL string ``record_schema``.

    Attribute names are prefixed with ``_``. Returns null unless the entire input is one well-formed
    document with the given root. As with JSON, an envelope forces Spark to parse the whole input.

    Internal entities are expanded; external entities are never resolved. Returns null if the
    document references an external entity or entity expansion adds more than 64 MB.
    """
    document = as_column(document)
    body = _extract_xml_body(document)
    checksum = md5(document)
    envelope = concat(lit("<all>"), body, lit("<seal>"), checksum, lit("</seal></all>"))
    root_type = f"array<struct<`{row_tag}`: array<struct<{record_schema}>>>>"
    schema = f"`{root_tag}` {root_type}, _VALUE string, seal string, faulty string"

    def extract_records(parsed: Column) -> Column:
        has_single_root = (array_size(parsed[root_tag]) == 1) & parsed[
            "_VALUE"
        ].isNull()
        return when(
            has_single_root, coalesce(get(parsed[root_tag], 0)[row_tag], array())
        )

    return _unwrap_if_valid(
        from_xml(envelope, schema, _CORRUPT_RECORD_OPTIONS), checksum, extract_records
    )


def parse_csv_header(document: ColumnOrName) -> Column:
    """Return the column names from a CSV header, or an empty array for null or empty input."""
    first_line = regexp_extract(document, r"\A([^\n]*?)(?:\r?\n|\z)", 1)
    return when(as_column(document) != "", split_csv_fields(first_line)).otherwise(
        array()
    )


def split_csv_lines(document: ColumnOrName) -> Column:
    """Split a CSV document on LF or CRLF, skipping the header and empty lines."""
    body = get(split(document, "\n", 2), 1)
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of fields; ``from_csv`` requires a fixed field count."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def get_csv_field(fields: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the field at a 1-based position, or null if it is empty or the position is 0."""
    return empty_as_null(get(fields, as_column(position).cast("int") - 1))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _extract_xml_body(document: Column) -> Column:
    """Strip the XML prolog and expand the entities it declares."""
    prolog = regexp_extract(document, _XML_PROLOG, 0)
    body = regexp_replace(document, _XML_PROLOG, "")
    names, values = (
        regexp_extract_all(prolog, lit(_XML_ENTITY), group) for group in (1, 2)
    )

    def build_entity(name: Column, quoted_value: Column) -> Column:
        reference = concat(lit("&"), name, lit(";")).alias("reference")
        value = substr(quoted_value, lit(2), length(quoted_value) - 2).alias("value")
        return when(name != "", struct(reference, value))

    def expand_entity(text: Column, entity: Column) -> Column:
        reference = entity["reference"]
        value = entity["value"]
        occurrences = (length(text) - length(replace(text, reference))) / length(
            reference
        )
        added_length = length(text) + occurrences * length(value) - length(document)
        return when(
            added_length <= _MAX_ENTITY_EXPANSION, replace(text, reference, value)
        )

    entities = array_compact(zip_with(names, values, build_entity))

    def expand_next_level(state: Column, _: Column) -> Column:
        """Run one expansion pass. Entities can be nested, so passes repeat until convergence."""
        next_state = array(aggregate(entities, state[0], expand_entity), state[0])
        return when(state[0].eqNullSafe(state[1]), state).otherwise(next_state)

    def expand_segment(segment: Column) -> Column:
        expanded = aggregate(entities, array(segment, lit(None)), expand_next_level)[0]
        return when(segment.startswith("<![CDATA["), segment).otherwise(expanded)

    # Replace segments over the expansion limit with a bare ampersand to force a parse failure.
    expanded_body = array_join(
        transform(split(body, _CDATA_BOUNDARY), expand_segment), "", "& "
    )
    return when(prolog.contains("<!ENTITY"), expanded_body).otherwise(body)


def _unwrap_if_valid(
    envelope: Column, checksum: Column, extract_payload: Callable[[Column], Column]
) -> Column:
    """Return the envelope's payload, or null if invalid. A lambda binding avoids reparsing it."""

    def unwrap(parsed: Column) -> Column:
        return when(
            (parsed["seal"] == checksum) & parsed["faulty"].isNull(),
            extract_payload(parsed),
        )

    return transform(array(envelope), unwrap)[0]
