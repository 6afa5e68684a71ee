"""Toxicity classifier using calibrated gradient-boosted trees on lexicon, pronoun, style and obfuscation features.

The lexicon is also learned from the labelled documents, so the classifier covers the languages in its training data.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import aggregate, literal, quote_identifier
from stratafill.llm.arrays import column_to_matrix, matrix_to_column
from stratafill.llm.boosting import CalibratedForest, fit_calibrated_forest
from stratafill.llm.tasks import Batches, map_batches, map_values
from stratafill.llm.texts import (
    as_strings,
    split_batches,
    split_words,
    text_bytes,
    text_hash,
    select_text_rows,
)
from stratafill.llm.toxicity_features import (
    EVIDENCE_TIERS,
    FEATURES,
    STEM_LENGTHS,
    Lexicon,
    TermOccurrences,
    document_log_likelihood_ratios,
    build_feature_matrix,
    deobfuscate_words,
)
from stratafill.session import materialize

# Feature extraction uses about 20 times as much memory as the input text.
_FEATURE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. It holds no Spark objects and can be pickled."""

    lexicon: Lexicon
    trees: CalibratedForest

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and a document-level ``score`` from 0 to 1, without a shuffle.

        The score depends only on the text. Each input row produces one output row, and NULL text is scored as empty
        text. Other columns are ignored, and empty input produces empty output.
        """
        text_df = select_text_rows(
            docs, id_col, text_col, text_hash=text_hash(text_col)
        )
        return text_df.select(
            "doc_id", "text_hash", self._score_column(text_df, "text").alias("score")
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns regardless of their names.

        Rows are scored within their input partition, so no join or shuffle is needed at any scale.
        """
        return docs.filter(self._score_column(docs, text_col) < threshold)

    def _score_column(self, docs: DataFrame, text_col: str) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            batches = split_batches(
                iter([pa.record_batch({"text": texts})]), _FEATURE_BYTES
            )
            scores = [
                model.trees.probabilities(
                    build_feature_matrix(batch["text"], model.lexicon)
                )
                for batch in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return map_values(docs, text_bytes(text_col), score_batch, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 30_000,
    max_terms: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on at most ``max_training_docs`` labelled documents, sampled by ID hash.

    The lexicon keeps the ``max_terms`` words and stems with the most evidence. Labels must be 0 or 1; rows with any
    other label or a NULL ID are ignored. Texts are deduplicated and treated as toxic if any duplicate is labelled
    toxic. If several texts share an ID, only one is used. With no toxic examples, every score is 0.
    """
    examples_df = _sample_training_examples(
        docs, labels, max_training_docs, id_col, text_col, label_col
    )
    lexicon = _learn_lexicon(examples_df, max_terms)

    def extract_features(batches: Batches) -> Batches:
        for batch in split_batches(batches, _FEATURE_BYTES):
            features = build_feature_matrix(
                batch["text"], lexicon, batch["label"].to_numpy()
            )
            yield batch.select(["text_hash", "label"]).append_column(
                "features", matrix_to_column(features)
            )

    features_df = map_batches(
        examples_df,
        extract_features,
        "text_hash long, label int, features array<double>",
    )
    sample = features_df.toArrow().sort_by("text_hash")
    trees = fit_calibrated_forest(
        column_to_matrix(sample["features"], len(FEATURES)), sample["label"].to_numpy()
    )
    return ToxicityModel(lexicon, trees)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample deduplicated texts with their labels. IDs are sampled first so that only their texts are shuffled."""
    text_df = select_text_rows(docs, id_col, text_col, text_hash=text_hash(text_col))
    parsed_labels_df = labels.selectExpr(
        f"bigint({quote_identifier(id_col)}) AS doc_id",
        f"try_cast({quote_identifier(label_col)} AS int) AS label",
    )
    doc_labels_df = aggregate(
        parsed_labels_df.filter("label IN (0, 1)"), "doc_id", label="max(label)"
    )
    sampled_df = (
        doc_labels_df.join(text_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
    )
    ranked_by_id_df = text_df.join(F.broadcast(sampled_df), "doc_id").selectExpr(
        "text_hash",
        "label",
        "text",
        "row_number() OVER (PARTITION BY doc_id ORDER BY text_hash) AS in_id",
    )
    ranked_by_text_df = ranked_by_id_df.filter("in_id = 1").selectExpr(
        "*", "row_number() OVER (PARTITION BY text_hash ORDER BY label DESC) AS in_text"
    )
    return materialize(
        ranked_by_text_df.filter("in_text = 1").select("text_hash", "label", "text")
    )


def _learn_lexicon(examples_df: DataFrame, max_terms: int) -> Lexicon:
    def count_terms(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = split_words(as_strings(batch["text"]))
            labels = batch["label"].to_numpy()
            forms = deobfuscate_words(words.vocabulary)[0].dictionary_encode()
            occurrences = TermOccurrences(
                *words.occurrences(forms.indices.to_numpy()), forms.dictionary
            )
            for length in STEM_LENGTHS:
                terms, text_indices, term_indices, n_votes = occurrences.votes(length)
                counts_by_label = np.bincount(
                    2 * term_indices + labels[text_indices], n_votes, 2 * len(terms)
                ).astype(np.int64)
                columns = [
                    np.full(len(terms), length),
                    terms,
                    counts_by_label[::2],
                    counts_by_label[1::2],
                ]
                yield pa.record_batch(columns, ["length", "term", "n_clean", "n_toxic"])

    clean_weight, toxic_weight = vote_weights = document_log_likelihood_ratios(
        *examples_df.selectExpr("count_if(label = 1)", "count(*)").first()
    )
    counts_df = map_batches(
        examples_df, count_terms, "length long, term string, n_clean long, n_toxic long"
    )
    evidence_expr = f"sum(n_clean) * {literal(clean_weight)} + sum(n_toxic) * {literal(toxic_weight)}"
    # Keep terms just below the first tier: they reach it when a clean training text's own vote is left out.
    candidates_df = aggregate(
        counts_df, ["length", "term"], evidence=evidence_expr
    ).filter(
        (F.col("evidence") >= EVIDENCE_TIERS[0] + clean_weight) & (F.col("term") != "")
    )
    terms = defaultdict(list)
    weights = defaultdict(list)
    for length, term, weight in (
        candidates_df.orderBy(F.desc("evidence"), "length", "term")
        .limit(max_terms)
        .collect()
    ):
        terms[length].append(term)
        weights[length].append(weight)
    return Lexicon(dict(terms), dict(weights), vote_weights)
