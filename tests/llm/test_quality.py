"""Test the quality rules and perplexity filter against reference implementations and labelled documents."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from stratafill.llm import queries, queries_sql
from stratafill.llm.kneser_ney import KneserNey, modified_discounts
from stratafill.llm.perplexity import (
    END,
    START,
    STUTTER,
    count_ngrams,
    perplexity_filter,
    to_symbols,
)
from stratafill.llm.quality_rules import QualityThresholds, apply_quality_rules
from stratafill.llm.texts import select_text_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows


def generate_corrupted_texts(seed):
    """Return three deliberately corrupted variants of a generated text."""
    words = generate_text(seed, 200).split()
    return [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(word for word in words if len(word) > 4),
    ]


def mixed_quality_rows():
    clean_rows = [
        (100 + n, generate_text(100 + n, 60 + 2 * n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 50)
    ]
    return clean_rows + [
        (900 + n, text, "en") for n, text in enumerate(generate_corrupted_texts(5))
    ]


def reference_kneser_ney(texts, order):
    """Fit interpolated modified Kneser-Ney and return a recursive function for P(last symbol | context) of an n-gram."""
    counts = {
        order: Counter(gram for text in texts for gram in extract_ngrams(text, order))
    }
    for level in range(order - 1, 0, -1):
        counts[level] = Counter(gram[1:] for gram in counts[level + 1])
    discounted = {}
    totals = Counter()
    backoff_mass = defaultdict(float)
    for ngram_counts in counts.values():
        counts_of_counts = Counter(ngram_counts.values())
        discounts = modified_discounts(
            counts_of_counts[1],
            counts_of_counts[2],
            counts_of_counts[3],
            counts_of_counts[4],
        )
        for gram, n in ngram_counts.items():
            discounted[gram] = n - discounts[min(n, 3) - 1]
            totals[gram[:-1]] += n
            backoff_mass[gram[:-1]] += n - discounted[gram]

    def probability(gram):
        lower_order_prob = probability(gram[1:]) if len(gram) > 1 else 1 / 256
        return (
            (discounted.get(gram, 0) + backoff_mass[gram[:-1]] * lower_order_prob)
            / totals[gram[:-1]]
            if totals[gram[:-1]]
            else lower_order_prob
        )

    return probability


def extract_ngrams(text, order):
    padded = (
        bytes([START] * (order - 1)) + to_symbols(pa.array([(text or "").encode()]))[0]
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def assert_basic_counts(result, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(queries_sql.BASIC_QUALITY_COUNTS).to_arrow_table()
    assert_same_rows(result.select(expected.schema.names), expected)


def test_basic_counts_match_sql_on_edge_cases(spark):
    phrase = "a b c d e f g h"
    text_at_threshold = f"{phrase} i {' '.join(map(str, range(42)))} {phrase} i"
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 10_000]
    docs = documents(
        spark,
        [
            *rows,
            (50, phrase),
            (51, phrase),
            (52, text_at_threshold),
            (53, generate_text(6, 3000) * 2),
        ],
    )
    assert_basic_counts(apply_quality_rules(docs), docs)


@pytest.mark.usefixtures("either_plan")
def test_divergence_rejects_corrupted_and_wrong_language_text_despite_many_duplicates(
    spark,
):
    rows = mixed_quality_rows() + [
        (910, generate_text(1, 400, "de"), "en"),
        (1, generate_text(1, 30_000), "en"),
        (2, generate_corrupted_texts(1)[0], "rare"),
    ]
    rows += [(1000 + n, generate_corrupted_texts(5)[1], "en") for n in range(80)]
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert {row.doc_id for row in results if not row.kept} == {
        row[0] for row in rows if row[0] >= 900
    }
    assert not any(row.base_failed for row in results)


@pytest.mark.usefixtures("either_plan")
def test_duplicate_rows_do_not_bias_common_word_selection(spark):
    rows = [(n, f"zz {letter * 2} " * 30) for n, letter in enumerate("bcdef")]
    rows += (
        [(8, "aa gg " * 30)] * 49 + [(None, "aa hh " * 30)] * 49 + [(9, "ii jj " * 30)]
    )
    results = apply_quality_rules(
        documents(spark, rows),
        QualityThresholds(max_repeat_percent=100),
        n_common_words=1,
    ).collect()
    assert Counter(row.doc_id for row in results if not row.kept) == {
        8: 49,
        None: 49,
        9: 1,
    }


def test_distances_match_jensen_shannon_and_are_null_for_short_texts(spark):
    def jensen_shannon_distance(p, q):
        mixture = (np.array(p) + q) / 2
        return math.sqrt(
            sum(
                x * math.log2(x / m)
                for probs in (p, q)
                for x, m in zip(probs, mixture)
                if x
            )
            / 2
        )

    rows = [(n, f"aa {letter * 2} " * 30) for n, letter in enumerate("bcdef")] + [
        (8, "aa 11 22 33 " * 15),
        (9, "AA 1"),
    ]
    thresholds = QualityThresholds(min_words=1, max_repeat_percent=100)
    results = {
        row.doc_id: row
        for row in apply_quality_rules(
            documents(spark, rows), thresholds, n_common_words=1
        ).collect()
    }
    assert results[0].char_distance == results[0].word_distance == 0
    assert results[8].word_distance == pytest.approx(
        jensen_shannon_distance([1 / 4, 3 / 4], [1 / 2, 1 / 2])
    )
    assert results[8].char_distance == pytest.approx(
        jensen_shannon_distance([1 / 6, 1 / 3, 1 / 2], [2 / 3, 1 / 3, 0])
    )
    assert (results[9].char_distance, results[9].word_distance, results[9].kept) == (
        None,
        None,
        True,
    )


def test_symbols_mark_end_of_text_and_repeated_words():
    end_marker = bytes([END])
    repeat_marker = bytes([STUTTER])
    symbols = to_symbols(pa.array([b"-", b"no no no way", b"way", b"", b"a  a   "])[1:])
    assert symbols == [
        b"no" + repeat_marker + b"no" + repeat_marker + b"no way" + end_marker,
        b"way" + end_marker,
        end_marker,
        b"a  a   " + end_marker,
    ]


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert modified_discounts(100, 50, 30, 20) == pytest.approx((0.5, 1.1, 5 / 3))
    assert (
        modified_discounts(3, 0, 0, 0)
        == modified_discounts(10, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    model = KneserNey.train(
        count_ngrams(
            select_text_rows(documents(spark, mixed_quality_rows()), "doc_id", "text"),
            3,
        ),
        3,
    )
    contexts = [
        int.from_bytes(context)
        for context in (b"th", b"qe", b"\0\0", bytes([START] * 2))
    ]
    trigrams = [context << 8 | symbol for context in contexts for symbol in range(256)]
    trigrams_df = spark.createDataFrame(pa.table({"gram": trigrams}))
    by_context = (
        model.with_probability(trigrams_df)
        .selectExpr("gram >> 8 AS context", "probability")
        .groupBy("context")
    )
    assert [
        total for _, total in by_context.sum("probability").collect()
    ] == pytest.approx([1] * 4)


def test_edge_case_perplexities_match_reference_model_across_many_blocks(spark):
    rows = edge_case_rows() + mixed_quality_rows()
    trusted_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [None, 100, *range(100, 180)]], "doc_id long"
    )
    results = perplexity_filter(
        documents(spark, rows), trusted_ids_df, block_bytes=3600
    ).collect()

    def signed_hash(text):
        return (xxh64_intdigest((text or "").encode(), 42) ^ 2**63) - 2**63

    model = reference_kneser_ney(
        [
            text
            for n, text, *_ in rows
            if n in range(100, 180) and signed_hash(text) % 5
        ],
        5,
    )
    expected = []
    for doc_id, text, *_ in rows:
        ngram_counts = Counter(extract_ngrams(text, 5))
        bits = -sum(n * math.log2(model(gram)) for gram, n in ngram_counts.items())
        expected.append(
            (
                doc_id,
                signed_hash(text),
                ngram_counts.total(),
                2 ** (bits / ngram_counts.total()),
            )
        )
    assert_same_rows(
        [(row.doc_id, row.text_hash, row.n_symbols, row.perplexity) for row in results],
        expected,
        1e-5,
    )
    retained_ids = {row.doc_id for row in results if row.kept}
    assert retained_ids >= {0, 1, *range(100, 200)} and not retained_ids & {
        900,
        901,
        902,
    }


def test_perplexity_threshold_is_calibrated_per_language(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(n, 80), "en") for n in range(60)] + [
        (n, rng.randbytes(200).hex(), "hex") for n in range(60, 120)
    ]
    rows += [
        (200, rng.randbytes(200).hex(), "en"),
        (201, rng.randbytes(200).hex(), "hex"),
    ]
    result = perplexity_filter(
        documents(spark, rows),
        spark.range(120).toDF("doc_id"),
        3,
        min_calibration_docs=3,
    )
    assert [row.doc_id for row in result.collect() if not row.kept] == [200]


def test_handles_empty_input_and_no_trusted_documents(spark):
    empty_df = documents(spark, [])
    assert (
        apply_quality_rules(empty_df).collect()
        == perplexity_filter(empty_df, empty_df).collect()
        == []
    )
    (row,) = perplexity_filter(documents(spark, [(1, "any text")]), empty_df).collect()
    assert (row.perplexity, row.limit, row.kept) == (256, None, True)


def test_queries_agree_with_sql_and_quality_labels_on_sample_documents(
    spark, small_dir, medium_dir
):
    assert_basic_counts(
        queries.divergence_rules(spark, small_dir),
        queries.read_table(spark, small_dir, "documents"),
    )
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    divergence_df = queries.divergence_rules(spark, medium_dir).where("n_words >= 20")
    perplexity_df = queries.evaluate_perplexity(
        docs, labels.where("doc_id < 500")
    ).where("doc_id >= 500")
    for result in (divergence_df, perplexity_df):
        retention_rates = (
            result.join(labels, "doc_id").toPandas().groupby("quality").kept.mean()
        )
        assert retention_rates[1] > 0.98 and retention_rates[0] < 0.15
