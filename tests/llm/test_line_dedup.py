from collections import Counter

from pyspark.sql.functions import lit

from martwork.llm import queries
from martwork.llm.line_dedup import drop_shared_lines
from martwork.queries import equivalent_sql
from tests.llm.corpus import (
    assert_preserves_columns,
    row_counts,
    documents,
    edge_case_rows,
)
from tests.support import query_duckdb, collect_sorted_rows, setting

BOILERPLATE_LINE = "all rights réserved."
SHORT = "nineteen characters"
TWICE = "a line under only two different ids"


def test_shared_lines_are_kept_only_for_largest_doc_id(spark, assert_native):
    cases = [
        (1, f"a\n{BOILERPLATE_LINE}\nb\n\x0b ALL Rights réserved.\r\n", "a\nb\n", 2),
        (
            1,
            f"{BOILERPLATE_LINE}\nother text, same id\n{TWICE}",
            f"other text, same id\n{TWICE}",
            1,
        ),
        (2, f"{BOILERPLATE_LINE}\n{SHORT}\n{TWICE}", f"{SHORT}\n{TWICE}", 1),
        (2, f"{BOILERPLATE_LINE}\n{SHORT}\n{TWICE}", f"{SHORT}\n{TWICE}", 1),
        (None, BOILERPLATE_LINE, "", 1),
        (
            3,
            f"{BOILERPLATE_LINE}\n{SHORT}\n{BOILERPLATE_LINE}",
            f"{BOILERPLATE_LINE}\n{SHORT}\n{BOILERPLATE_LINE}",
            0,
        ),
        (
            4,
            f"{BOILERPLATE_LINE.upper()}\n\xa0{BOILERPLATE_LINE}\n{SHORT}",
            f"{BOILERPLATE_LINE.upper()}\n\xa0{BOILERPLATE_LINE}\n{SHORT}",
            0,
        ),
        *((doc_id, text, text, 0) for doc_id, text in edge_case_rows()),
    ]
    df = documents(spark, [case[:2] for case in cases])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result = drop_shared_lines(df.withColumn("n_lines", lit("replaced")))
        actual = row_counts(result, "doc_id", "text", "n_lines", "n_dropped")
    assert actual == Counter(
        (doc_id, expected_text, (text or "").count("\n") + 1, n_dropped)
        for doc_id, text, expected_text, n_dropped in cases
    )
    assert_preserves_columns(result, df)
    assert_native(result)


def test_sample_results_match_equivalent_sql(spark, sample_dir):
    result = queries.shared_line_removal(spark, sample_dir)
    expected = query_duckdb(sample_dir, equivalent_sql(queries.shared_line_removal))
    assert (result.columns, collect_sorted_rows(result)) == expected
