"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py data/ pieces/

Each stage takes a session, the previous stage's output, and the data directory containing ``labels``. All stages but
the last return only the columns of ``documents``. NULL text is treated as empty, NULLs in other columns pass through,
and empty input produces empty output. Filter results are joined back on both id and text, so rows with duplicate or
NULL ids are still evaluated individually.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafill.llm.queries import (
    group_near_duplicates,
    evaluate_perplexity,
    pack_for_training,
    read_table,
    train_toxicity,
)
from stratafill.llm.suffix_dedup import decode_remaining_text, remove_repeats
from stratafill.llm.texts import text_hash
from stratafill.operators.joins import sparse_lookup_join
from stratafill.session import build_session, materialize, make_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on the trusted documents."""
    return _exclude_rejected(
        docs,
        evaluate_perplexity(docs, read_table(spark, sf_dir, "labels")).filter(
            "NOT kept"
        ),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not."""
    return train_toxicity(docs, read_table(spark, sf_dir, "labels")).keep_clean(
        docs.select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, even if it has exact duplicates."""
    row_counts = (
        group_near_duplicates(docs).groupBy(*_ROW_KEY_COLUMNS, "is_first").count()
    )
    duplicates = materialize(row_counts.filter("NOT is_first OR count > 1"))
    # Shuffle only the few first rows that have exact duplicates, to select one row per key.
    tied_rows = sparse_lookup_join(
        _with_text_hash(docs),
        duplicates.filter("is_first").select(_ROW_KEY_COLUMNS),
        _ROW_KEY_COLUMNS,
        "left_semi",
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY lang, source, n_chars, text IS NULL)"
    )
    return _exclude_rejected(docs, duplicates).unionByName(
        tied_rows.withColumn("place", row_number).filter("place = 1").select(COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 100 bytes or more, and drop documents that become empty."""
    deduplicated = remove_repeats(docs.select(COLUMNS), min_bytes=100).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    decoded = deduplicated.withColumn("text", decode_remaining_text(F.col("kept")))
    n_chars = "if(n_removed = 0, other.n_chars, bigint(length(text))) AS n_chars"
    return decoded.selectExpr("doc_id", "text", "other.lang", "other.source", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack them into 1,024-token sequences and return the segments with their ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs, sf_dir).write.parquet(
            f"{scratch_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir)


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS, text_hash().alias("text_hash"))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_keys = (
        rejected.select(_ROW_KEY_COLUMNS)
        .distinct()
        .withColumn("is_rejected", F.lit(True))
    )
    return (
        sparse_lookup_join(_with_text_hash(docs), rejected_keys, _ROW_KEY_COLUMNS)
        .filter("is_rejected IS NULL")
        .select(COLUMNS)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus for training."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
