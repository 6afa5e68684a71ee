"""Per-stage and end-to-end tests for the corpus pipeline. The low-quality and toxic texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from stratafill.llm.queries import SCHEMAS
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
)

PASSAGE = generate_text(77, 60)
CLEAN = [(n, generate_text(n, 90), "en") for n in range(100, 260)]
TOXIC = [(n, f"{generate_text(n, 90)} zorkle quibnut", "en") for n in range(300, 330)]
LOW_QUALITY = [(400, "### ".join(generate_text(400, 90).upper().split()), "en")]
DUPLICATES = [
    (500, CLEAN[0][1], "en"),
    (501, CLEAN[1][1].replace(" ", "  ", 1), "en"),
    CLEAN[2],
    CLEAN[2],
]
SHARED_PASSAGE_DOCS = [
    (600, f"{generate_text(600, 90)}\n{PASSAGE}", "en"),
    (601, f"{PASSAGE} {generate_text(601, 90)}", "en"),
    (602, PASSAGE, "en"),
]


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, 1, int(n >= 300)) for n, *_ in CLEAN[:120] + TOXIC[:22] if rows]
    spark.createDataFrame(labels, SCHEMAS["labels"]).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.usefixtures("either_plan")
def test_each_stage_drops_expected_documents_and_handles_edge_cases(spark, tmp_path):
    rows = (
        CLEAN
        + TOXIC
        + LOW_QUALITY
        + DUPLICATES
        + SHARED_PASSAGE_DOCS
        + edge_case_rows()
        + [(250, LOW_QUALITY[0][1]), (None, LOW_QUALITY[0][1])]
    )
    data_dir = write_corpus(spark, tmp_path, rows)
    docs, dropped_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_counts = Counter(row.doc_id for row in docs.collect())
        conflicting_cols_df = docs.select(corpus_pipeline.COLUMNS).selectExpr(
            "*", "0 AS text_hash", "0 AS kept", "0 AS count"
        )
        stage(spark, conflicting_cols_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert ", ".join(map(" ".join, docs.dtypes)) == SCHEMAS["documents"]
        dropped_counts = input_counts - Counter(row.doc_id for row in docs.collect())
        dropped_by_stage.append(
            sorted(
                doc_id
                for doc_id in dropped_counts.elements()
                if doc_id in range(100, 1000)
            )
        )
    assert dropped_by_stage == [
        [250, 400],
        list(range(300, 330)),
        [102, 102, 500, 501],
        [602],
    ]

    retained_rows = docs.collect()
    expected = {n: text for n, text, _ in [*CLEAN, SHARED_PASSAGE_DOCS[0]]} | {
        601: f" {generate_text(601, 90)}"
    }
    assert {
        row.doc_id: row.text for row in retained_rows if row.doc_id in expected
    } == expected
    assert all(row.n_chars == len(row.text) for row in retained_rows if row.text)
    segments = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    n_tokens = sum(
        len(reference_token_ids("byte_bpe_50k.json", row.text)) + 1
        for row in retained_rows
    )
    assert sum(segment.length for segment in segments) == n_tokens


@pytest.mark.parametrize(
    "rows", [[], CLEAN + TOXIC + LOW_QUALITY + DUPLICATES], ids=["empty", "mixed"]
)
def test_end_to_end_run_packs_only_clean_documents(spark, tmp_path, rows):
    segments = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert sorted(segment.doc_id for segment in segments) == [
        n for n, *_ in CLEAN if rows
    ]
