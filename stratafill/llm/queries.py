"""Predefined queries that run each operator on the tables in a data directory.

Large outputs, such as token ids or deduplicated text, are reported as checksums
so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafill.llm.bpe import BytePairCodec
from stratafill.llm.curve_search import CurveIndex
from stratafill.llm.packing import pack_documents
from stratafill.llm.perplexity import perplexity_filter
from stratafill.llm.quality_rules import apply_quality_rules
from stratafill.llm.simhash import group_by_simhash
from stratafill.llm.suffix_dedup import remove_repeats
from stratafill.llm.token_shards import write_token_shards
from stratafill.llm.tokenizing import vocabulary_file
from stratafill.llm.toxicity import ToxicityModel, fit_toxicity
from stratafill.llm.url_filters import filter_urls, create_rule_table
from stratafill.operators.joins import lookup_join
from stratafill.session import make_scratch_path
from stratafill.sources.catalog import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string",
}

# Static allow/block rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Selects the 20% of documents held out as the toxicity classifier's test set.
_IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, using its schema from ``SCHEMAS`` if one is defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_table_path(sf_dir, name))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity classifier, excluding the labels of the held-out test set."""
    return fit_toxicity(docs, labels.filter(f"NOT {_IS_HELD_OUT}"))


def evaluate_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scores_df = train_toxicity(docs, labels).score(docs)
    return scores_df.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def evaluate_perplexity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run the perplexity filter, using documents labelled as high quality as the trusted set."""
    return perplexity_filter(docs, labels.filter("quality = 1"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents by the SimHash of 3-word shingles, with a maximum Hamming distance of 3."""
    return group_by_simhash(docs, shingle_words=3, max_distance=3)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token byte-level BPE sequences (end-of-document id 0), with a checksum per piece."""
    pieces_df = pack_documents(
        docs, vocabulary_file("byte_bpe_50k.json"), end_id=0, capacity=1024
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted probability that each document is toxic."""
    return evaluate_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def curve_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return CurveIndex.fit(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_table(spark, sf_dir, "documents")).drop("ids")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template.

    A page whose path ends in the id of a labelled document inherits its label: bad if low quality or toxic.
    """
    doc_id_expr = "try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)[^0-9?#]*([?#]|$)') AS bigint) AS doc_id"
    pages = read_table(spark, sf_dir, "pages").selectExpr("page_id", "url", doc_id_expr)
    labels = read_table(spark, sf_dir, "labels").filter("doc_id IS NOT NULL")
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 0 OR toxic = 1) AS is_bad")
    )
    return filter_urls(
        lookup_join(pages, doc_labels_df, "doc_id"), create_rule_table(spark, URL_RULES)
    )


def divergence_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, distances from its language's reference, and ``kept`` flag."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents")).drop("text_hash")


def wavelet_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' word-level BPE token ids as wavelet shards, and summarize each stored document."""
    docs = read_table(spark, sf_dir, "documents")
    path = make_scratch_path(spark, "token-shards")
    store = write_token_shards(
        docs, path, vocabulary_file("word_bpe_49k.json"), end_id=1
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, and report removal counts and a checksum of each remaining text."""
    return remove_repeats(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and its ``kept`` flag."""
    scored_df = evaluate_perplexity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return scored_df.drop("text_hash")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return checksums of the token ids and bytes."""
    codec = BytePairCodec(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    return codec.round_trip(read_table(spark, sf_dir, "documents"))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near-duplicates."""
    groups_df = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
