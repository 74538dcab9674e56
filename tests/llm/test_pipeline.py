"""Per-stage and end-to-end tests for the corpus pipeline. The token below is a fake test credential."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from addonkeys.runtime.scratch import materialize
from tests.llm.corpus import documents
from tests.llm.test_language import SYLLABLES, generate_language_text
from tests.support import LARGE_DATA_SETTINGS, as_multiset, session_settings

CLEAN_RECORDS = [
    (i, generate_language_text(lang, i, 300), lang, "ab"[i % 2])
    for i, lang in enumerate([*SYLLABLES] * 15)
]
TEXT_WITH_SECRET = f"{generate_language_text('aa', 99)} token=madeupmadeup"
EDGE_CASE_RECORDS = [
    *[(100, None, "aa", "a"), (101, "", None, None), (102, "1234 5678", "bb", "a")],
    *[
        (103, *CLEAN_RECORDS[0][1:]),
        (104, CLEAN_RECORDS[0][1].upper(), None, "b"),
        CLEAN_RECORDS[1],
    ],
    *[
        (105, TEXT_WITH_SECRET, None, None),
        (None, generate_language_text("bb", 98, 20_000), None, "b"),
    ],
]


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, tmp_path):
    docs_df = documents(spark, CLEAN_RECORDS + EDGE_CASE_RECORDS)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    identified, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )

    assert as_multiset([row.doc_id for row in identified]) == as_multiset(
        [*range(45), 1, 103, 104, 105, None]
    )
    assert as_multiset([row.doc_id for row in deduplicated]) == as_multiset(
        [*range(45), 105, None]
    )
    assert [row.text for row in set(redacted) - set(deduplicated)] == [
        TEXT_WITH_SECRET.replace("token=madeupmadeup", "[REDACTED]")
    ]
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert (
        word_counts[None] == 3 * 81
        and abs(word_counts["b"] - 2 * word_counts["a"]) <= 1
    )
    assert as_multiset([row.doc_id for row in packed if row.start == 0]) == as_multiset(
        [row.doc_id for row in mixed]
    )

    group_cols = ["doc_id", "doc_tokens"]
    end_to_end_df = corpus_pipeline.run(spark, str(tmp_path))
    assert as_multiset(end_to_end_df.groupBy(*group_cols).sum("length")) == as_multiset(
        stage_dfs[-1].groupBy(*group_cols).sum("length")
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix_to_weights]
)
def test_stage_shuffles_document_text_only_once(spark, stage):
    result_df = stage(spark, materialize(documents(spark, CLEAN_RECORDS)), "")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"Exchange\s+Input .*\brow#", plan)) == 1
