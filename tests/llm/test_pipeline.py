from unittest.mock import Mock

import pytest

import corpus_pipeline
from martwork.llm.tables import SCHEMAS
from martwork.sources.files import materialize
from tests.llm.corpus import assert_preserves_columns, documents, edge_case_rows, prose
from tests.support import make_df, collect_sorted_rows

FOOTER = prose(50, 12)
ITEM = prose(51, 30)
ARTICLE = prose(52, 2000)
ROWS = [
    (1, f"{prose(1, 80)}\n{FOOTER}"),
    (2, f"{prose(2, 80)}\n{FOOTER}"),
    (3, f"{prose(3, 80)}\n{FOOTER}"),
    (4, "$$$ ".join(prose(4, 80).split()) + f"\n{FOOTER}"),
    (5, ARTICLE),
    (6, f"{ARTICLE} more"),
    (7, f"{prose(7, 300)} {ITEM} {prose(8, 300)}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, SCHEMAS["benchmark"], [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    source_df = docs_df = documents(spark, ROWS + edge_case_rows())
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, corpus_dir))
    *filtered_dfs, packed_df = results.values()
    for result in filtered_dfs:
        assert result.columns == source_df.columns
        assert_preserves_columns(result, source_df)

    def expected_ids(*regular_ids, n_copies):
        edge_case_ids = [905, *[907] * n_copies, 908, 908, 2**63 - 1, None]
        return [(doc_id,) for doc_id in (-(2**63), *regular_ids, *edge_case_ids)]

    assert [collect_sorted_rows(result, "doc_id") for result in filtered_dfs] == [
        expected_ids(1, 2, 3, 5, 6, 7, n_copies=2),
        expected_ids(1, 2, 3, 5, 6, 7, n_copies=2),
        expected_ids(1, 2, 3, 5, 7, n_copies=1),
        expected_ids(1, 2, 3, 5, n_copies=1),
    ]
    assert collect_sorted_rows(packed_df.filter("start = 0"), "doc_id") == expected_ids(
        1, 2, 3, 5, n_copies=1
    )
    expected_texts = [prose(1, 80), prose(2, 80), ROWS[2][1]]
    actual = collect_sorted_rows(
        filtered_dfs[-1].filter("doc_id IN (1, 2, 3)"), "doc_id", "text", "n_chars"
    )
    assert actual == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts, start=1)
    ]


def test_pipeline_handles_empty_corpus_and_skips_completed_stages(
    spark, corpus_dir, tmp_path, monkeypatch
):
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).isEmpty()
    failing_stages = [
        (name, Mock(side_effect=AssertionError)) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert "token_ids" in corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).columns
