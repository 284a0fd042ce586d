"""Replace personal data (PII) with realistic surrogates, using only Spark expressions.

Unlike placeholders, surrogates keep the text natural for training: phone numbers remain phone
numbers, and names keep their gender and language. The mapping from entities to surrogates is
one-to-one and consistent across the corpus.

Only documents containing PII are materialized and joined. The rest pass through without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from martwork.llm.entities import (
    normalise_mention,
    has_mentions,
    classify_mention,
    build_mention_pattern,
)
from martwork.llm.rows import DOCUMENT_KEY, join_by_key, wrap_keyed_rows, unwrap_rows
from martwork.llm.surrogates import (
    substitute_given_name,
    generate_surrogate,
    match_mention_format,
)
from martwork.operators.joins import lookup_join
from martwork.sources.files import materialize

MAX_ATTEMPTS = 64

_ENTITY_KEY = ["kind", "entity"]
_REPLACEMENTS_SCHEMA = "array<struct<kind: string, surrogate: string>>"


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and list them, in order, in ``replacements``.

    Detects the entity kinds in ``entities.ENTITY_PATTERNS``. Output is deterministic for a given
    corpus and ``key``. The key can be recovered from query plans, and the scratch directory holds
    original values until the application ends, so secure event logs and that directory like the
    source data.

    Null, empty and PII-free texts are unchanged and have no replacements. Each row is rewritten
    from its own text, regardless of id, and duplicate rows are preserved. Other columns pass
    through, except an existing ``replacements`` column. Empty input produces empty output.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    rows = wrap_keyed_rows(documents)
    text = col("row.text")
    pii_rows = rows.filter(has_mentions(text)).withColumn(
        "pattern", build_mention_pattern(text)
    )
    segmented_rows = materialize(
        pii_rows.select(
            *DOCUMENT_KEY,
            col("row").withField("text", lit("")).alias("row"),
            split(text, col("pattern")).alias("gaps"),
            regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        )
    )
    segments = zip_with(
        "gaps",
        "replacements.surrogate",
        lambda gap, surrogate: concat_ws("", gap, surrogate),
    )
    pseudonymized_rows = unwrap_rows(
        join_by_key(segmented_rows, _build_replacements(segmented_rows, key), "inner"),
        text=array_join(segments, ""),
        replacements=col("replacements"),
    )
    clean_rows = unwrap_rows(
        rows.filter(~has_mentions(text)),
        replacements=array().cast(_REPLACEMENTS_SCHEMA),
    )
    return clean_rows.union(pseudonymized_rows)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind, entity`` pair.

    Each attempt generates a candidate for every pending entity. Candidates that match a real entity
    or an assigned surrogate are rejected. If candidates collide, the smallest entity is assigned
    the value. Unassigned entities are retried. Given names come from a fixed list, so they are
    permuted within that list instead.
    """
    originals = materialize(entities.select(*_ENTITY_KEY).distinct())
    is_given_name = col("kind") == "given_name"
    name_surrogate = substitute_given_name(col("entity"), key)
    assigned = originals.filter(is_given_name).withColumn("surrogate", name_surrogate)
    pending = originals.filter(~is_given_name)
    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        candidate = generate_surrogate(col("kind"), col("entity"), key, attempt)
        candidates = materialize(pending.withColumn("surrogate", candidate))
        reserved = assigned.select("kind", "surrogate").union(originals)
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = materialize(
            available.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        )
        assigned = assigned.unionByName(accepted)
        pending = candidates.select(*_ENTITY_KEY).join(
            accepted, _ENTITY_KEY, "left_anti"
        )
    raise RuntimeError(
        f"Some entities have no free surrogate after {MAX_ATTEMPTS} attempts"
    )


def _build_replacements(segmented_rows: DataFrame, key: str) -> DataFrame:
    """Return the ordered surrogates per document key, each formatted to match its mention."""
    mention, kind = col("mention"), col("kind")
    mentions = materialize(
        segmented_rows.select(
            *DOCUMENT_KEY, posexplode("mentions").alias("position", "mention")
        )
        .distinct()
        .withColumn("kind", classify_mention(mention))
        .withColumn("entity", normalise_mention(mention, kind))
    )
    surrogates = assign_surrogates(mentions, key)
    matched = lookup_join(
        mentions, surrogates, _ENTITY_KEY, spread_by=xxhash64(*DOCUMENT_KEY)
    )
    formatted_surrogate = match_mention_format(col("surrogate"), mention, kind).alias(
        "surrogate"
    )
    entry = struct("position", struct(kind, formatted_surrogate).alias("replacement"))
    sorted_replacements = sort_array(collect_list(entry)).replacement
    return matched.groupBy(*DOCUMENT_KEY).agg(sorted_replacements.alias("replacements"))
