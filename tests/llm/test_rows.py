from collections import Counter

import pytest

from martwork.llm import rows
from tests.llm.corpus import row_counts, documents
from tests.support import get_physical_plan, setting


@pytest.mark.parametrize(("max_keys", "is_shuffled"), [(2, False), (1, True)])
def test_anti_join_shuffles_only_above_broadcast_key_limit(
    spark, monkeypatch, max_keys, is_shuffled
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", max_keys)
    rows_to_keep = [(1, "a"), (1, "a"), (None, "b")]
    rows_to_drop = [(1, "c"), (None, None)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        filtered_df = rows.anti_join_by_key(
            documents(spark, rows_to_keep + rows_to_drop),
            rows.select_keyed_texts(documents(spark, rows_to_drop)),
        )
        assert (
            "Exchange hashpartitioning" in get_physical_plan(filtered_df)
        ) == is_shuffled
        assert row_counts(filtered_df, "doc_id", "text") == Counter(rows_to_keep)
