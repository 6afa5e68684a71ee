"""Document quality rules based on basic counts and divergence from per-language reference distributions.

Each document has two histograms: one of character classes and one of its language's most common words. Each is
compared with the language's reference distribution using the Jensen-Shannon distance, which ranges from 0 to 1.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
)
from stratafill.llm.arrays import (
    concat_ranges,
    flatten_binary,
    matrix_to_column,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from stratafill.llm.tasks import Batches, map_batches
from stratafill.llm.texts import (
    TokenizedTexts,
    as_strings,
    split_batches,
    split_words,
    text_hash,
    select_text_rows,
)
from stratafill.operators.joins import lookup_join, sparse_lookup_join
from stratafill.session import materialize

CHARACTER_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "uncased",
    "digit",
    "stop",
    "exclamation",
    "other",
)
# Character classes are defined either by an explicit character list or by Unicode category.
_CHARS_BY_CLASS = {
    "space": " \t\n\v\f\r",
    "symbol": "#*$%&|<>",
    "stop": ".,;:",
    "exclamation": "!?",
}
_CLASS_BY_UNICODE_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "Lo": "uncased",
    "Mn": "uncased",
    "Nd": "digit",
}

_PUNCTUATION = ".,;:!?\"'()[]"
_REPEAT_WINDOW = 8
# Characters occur in runs of the same class, so about three of them count as one independent sample.
_RUN_LENGTH = {"char": 3, "word": 1}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules.

    Attributes:
        min_words: Minimum word count to pass the basic rules.
        max_repeat_percent: Maximum percentage of words in repeated 8-word windows to pass the basic rules.
        max_char_distance: Maximum distance between a long document's character class distribution and the reference.
        max_word_distance: Maximum distance between a long document's common word distribution and the reference.
        noise_allowance: Extra divergence allowed, as a multiple of that expected from sampling noise. Short texts
            deviate from the reference by chance.
        min_chars_compared: Texts with fewer characters skip the character distribution check.
        min_words_compared: Texts with fewer words skip the word distribution check.
        min_reference_docs: Minimum number of distinct texts passing the basic rules to build a language's reference.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25
    noise_allowance: float = 2.5
    min_chars_compared: int = 100
    min_words_compared: int = 50
    min_reference_docs: int = 5


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    n_common_words: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute word and repetition counts for each document, and compare it with its language's reference.

    A language's common words are the top ``n_common_words`` by document frequency over distinct texts. Its reference
    is the median proportion of each bin over distinct texts that pass the basic rules, so low-quality and duplicate
    documents cannot skew it. The texts are scanned three times to avoid shuffling them.

    Each input row produces one output row. NULL text has no words and fails the basic rules, and NULL is treated as a
    separate language. Word frequency ties are broken alphabetically, and a document exactly at a threshold passes.
    Other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``text_hash``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
        duplicate an earlier line), ``n_repeat_words``, ``base_failed``, ``kept``, ``char_distance`` and
        ``word_distance``. The distances are NULL if the text is too short or its language has no reference.
    """
    text_df = select_text_rows(
        docs,
        id_col,
        text_col,
        text_hash=text_hash(text_col),
        lang=F.col(quote_identifier(lang_col)).cast("string"),
    )
    with_common_words_df = lookup_join(
        text_df, _top_words_by_language(text_df, n_common_words), "lang"
    )

    def compute_metrics(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            metrics = _measure(
                as_strings(batch["text"]), batch["common_words"], n_common_words
            )
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_hash", "lang")}
                | metrics
            )

    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"doc_id long, text_hash long, lang string, {count_fields}, char_bins array<long>, word_bins array<long>"
    too_repetitive_expr = (
        f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    )
    metrics_df = with_sql_columns(
        materialize(map_batches(with_common_words_df, compute_metrics, schema)),
        base_failed=f"n_words < {thresholds.min_words} OR {too_repetitive_expr}",
        n_chars="word_chars + char_bins[0]",
    )

    histogram_specs = {
        "char": (
            "n_chars",
            len(CHARACTER_CLASSES),
            thresholds.min_chars_compared,
            thresholds.max_char_distance,
        ),
        "word": (
            "n_words",
            n_common_words + 1,
            thresholds.min_words_compared,
            thresholds.max_word_distance,
        ),
    }
    reference_exprs = {}
    distance_exprs = {}
    outlier_conditions = []
    for kind, (size_col, n_bins, min_size, max_distance) in histogram_specs.items():
        medians_expr = ", ".join(
            f"percentile_approx({kind}_bins[{i}] / {size_col}, 0.5, 2000)"
            for i in range(n_bins)
        )
        reference_exprs[f"{kind}_reference"] = f"array({medians_expr})"
        distance_expr = _jensen_shannon_distance(f"{kind}_bins", f"{kind}_reference")
        distance_exprs[f"{kind}_distance"] = (
            f"if({size_col} >= {max(min_size, 1)}, {distance_expr}, NULL)"
        )
        # Chi-square approximation: n samples diverge from their true distribution by (bins - 1) / (8 n ln 2) bits on average.
        noise = thresholds.noise_allowance * (n_bins - 1) / (8 * math.log(2))
        sample_size_expr = f"{size_col} / {_RUN_LENGTH[kind]}"
        outlier_conditions.append(
            f"pow({kind}_distance, 2) > {literal(max_distance**2)} + try_divide({literal(noise)}, {sample_size_expr})"
        )

    valid_df = (
        metrics_df.where("NOT base_failed AND n_words > 0").drop("doc_id").distinct()
    )
    reference_df = aggregate(valid_df, "lang", n_docs="count(*)", **reference_exprs)
    scored_df = with_sql_columns(
        lookup_join(
            metrics_df,
            reference_df.where(f"n_docs >= {thresholds.min_reference_docs}"),
            "lang",
        ),
        **distance_exprs,
    )
    kept_expr = f"NOT base_failed AND NOT coalesce({' OR '.join(outlier_conditions)}, false) AS kept"
    return scored_df.selectExpr(
        "doc_id",
        "text_hash",
        *_COUNT_COLUMNS,
        "base_failed",
        kept_expr,
        *distance_exprs,
    )


def _jensen_shannon_distance(left_col: str, right_col: str) -> str:
    """Build a SQL expression for the Jensen-Shannon distance between two weight arrays, each normalized to sum to 1."""
    totals = ", ".join(
        f"aggregate({weights}, 0D, (total, x) -> total + x)"
        for weights in (left_col, right_col)
    )
    pairs = f"zip_with({left_col}, {right_col}, (x, y) -> struct(try_divide(x, sums[0]) AS p, try_divide(y, sums[1]) AS q))"
    term = " + ".join(
        f"if({prob} = 0, 0, {prob} * log2(2 * {prob} / (bin.p + bin.q)))"
        for prob in ("bin.p", "bin.q")
    )
    divergence = f"aggregate({pairs}, 0D, (total, bin) -> total + {term}) / 2"
    return f"transform(array(array({totals})), sums -> sqrt(abs({divergence})))[0]"


def _top_words_by_language(text_df: DataFrame, n_words: int) -> DataFrame:
    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in split_batches(batches, 8 << 20):
            words = split_words(as_strings(batch["text"]))
            languages = batch["lang"].dictionary_encode("encode")
            terms = _normalize_words(words.vocabulary).dictionary_encode()
            doc_idx, term_ids = words.occurrences(terms.indices.to_numpy())
            occurrences = {
                "pair": term_ids << 32 | languages.indices.to_numpy()[doc_idx],
                "vote": batch["vote"].take(doc_idx),
            }
            totals = (
                pa.table(occurrences)
                .group_by("pair", use_threads=False)
                .aggregate([("vote", "sum")])
            )
            term_lang_keys = totals["pair"].to_numpy()
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(term_lang_keys & 0xFFFFFFFF),
                    "word": terms.dictionary.take(term_lang_keys >> 32),
                    "votes": totals["vote_sum"].to_numpy(),
                }
            )

    partial_counts_df = map_batches(
        _weight_distinct_texts(text_df),
        count_doc_frequencies,
        "lang string, word string, votes double",
    )
    doc_freq_df = aggregate(
        partial_counts_df.where("word <> ''"),
        ["lang", "word"],
        n_docs="round(sum(votes))",
    )
    ranked_df = with_sql_columns(
        doc_freq_df,
        place="row_number() OVER (PARTITION BY lang ORDER BY n_docs DESC, word)",
    )
    return aggregate(
        ranked_df.where(f"place <= {n_words}"),
        "lang",
        common_words="sort_array(collect_list(word))",
    )


def _weight_distinct_texts(text_df: DataFrame) -> DataFrame:
    """Return ``lang``, ``text`` and ``vote``: a weight of 1 per distinct text, split across its rows with the smallest id."""
    join_keys = ["lang", "text_hash"]
    id_counts_df = aggregate(text_df, [*join_keys, "doc_id"], n="count(*)")
    duplicates_df = aggregate(
        id_counts_df, join_keys, n_copies="sum(n)", first="min(struct(doc_id, n))"
    ).where("n_copies > 1")
    canonical_df = sparse_lookup_join(
        text_df, duplicates_df.drop("n_copies"), join_keys
    ).where("first IS NULL OR doc_id <=> first.doc_id")
    return canonical_df.selectExpr("lang", "text", "1 / coalesce(first.n, 1) AS vote")


def _normalize_words(vocabulary: pa.StringArray) -> pa.StringArray:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)


def _measure(
    texts: pa.StringArray, common_words: pa.ListArray, n_common_words: int
) -> dict[str, object]:
    words = split_words(texts)
    char_bins = _character_histograms(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": char_bins.sum(axis=1)
        - char_bins[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": char_bins[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.view(pa.binary()).to_pylist()
            ],
            np.int64,
        ),
        "n_repeat_words": _count_repeated_words(words),
        "char_bins": matrix_to_column(char_bins),
        "word_bins": matrix_to_column(
            _word_histograms(words, common_words, n_common_words)
        ),
    }


@cache
def _character_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_ids = {
        category: CHARACTER_CLASSES.index(name)
        for category, name in _CLASS_BY_UNICODE_CATEGORY.items()
    }
    classes = np.array(
        [
            class_ids.get(category, len(CHARACTER_CLASSES) - 1)
            for category in categories
        ],
        np.uint8,
    )
    for name, chars in _CHARS_BY_CLASS.items():
        classes[list(map(ord, chars))] = CHARACTER_CLASSES.index(name)
    return classes


def _character_histograms(texts: pa.StringArray) -> np.ndarray:
    code_points = np.frombuffer(
        flatten_binary(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes_by_text = np.split(
        _character_class_table().take(code_points),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy())[1:-1],
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def _word_histograms(
    words: TokenizedTexts, common_words: pa.ListArray, n_common_words: int
) -> np.ndarray:
    """Count the occurrences of each text's common words, with a final bin for all other words."""
    common_terms = common_words.flatten().dictionary_encode()
    list_lengths = common_words.value_lengths().fill_null(0).to_numpy()
    term_ids = (
        pc.index_in(_normalize_words(words.vocabulary), common_terms.dictionary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    sorted_keys = np.sort(
        (parent_indices(words.offsets) << 32 | term_ids)[term_ids >= 0]
    )
    doc_idx = parent_indices(lengths_to_offsets(list_lengths))
    lookup_keys = doc_idx << 32 | common_terms.indices.to_numpy()
    bins = np.zeros((len(list_lengths), n_common_words + 1), np.int64)
    bins[doc_idx, concat_ranges(list_lengths)] = np.searchsorted(
        sorted_keys, lookup_keys, side="right"
    ) - np.searchsorted(sorted_keys, lookup_keys)
    bins[:, n_common_words] = np.diff(words.offsets) - bins.sum(axis=1)
    return bins


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by windows that repeat within each text. Hash matches are verified by exact comparison."""
    doc_idx = parent_indices(words.offsets)
    last_offset = _REPEAT_WINDOW - 1
    is_repeated = np.zeros(len(doc_idx), bool)
    if len(doc_idx) > last_offset:
        windows = sliding_window_view(words.codes.astype(np.uint32), _REPEAT_WINDOW)
        hashes = doc_idx[:-last_offset].astype(np.uint64)
        for column in windows.T:
            hashes *= _HASH_MULTIPLIER
            hashes += column
        starts = np.flatnonzero(doc_idx[:-last_offset] == doc_idx[last_offset:])
        sorted_hashes = np.sort(hashes[starts])
        starts = starts[
            pd.Index(hashes[starts]).isin(
                sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            )
        ]
        candidates = pd.DataFrame(np.column_stack((doc_idx[starts], windows[starts])))
        starts = starts[candidates.duplicated(keep=False).to_numpy()]
        is_repeated[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.offsets)
