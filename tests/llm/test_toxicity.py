"""Test toxicity features, boosted trees, probability calibration and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stratafill.llm import queries
from stratafill.llm.boosting import fit_calibrated_forest, fit_isotonic
from stratafill.llm.toxicity import fit_toxicity
from stratafill.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    build_feature_matrix,
    deobfuscate_words,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows

# Synthetic insults for testing.
INSULTS = ["zorkle", "zorkish", "quibnut"]


def test_normalizes_and_flags_obfuscated_words():
    words = [
        "Zorkle,",
        "z0rkl3",
        "z.o.r.k.l.e",
        "zoooorkle!",
        "good",
        "you're",
        "2024",
        "",
        "Ünï",
        "aa",
        "a",
    ]
    normalized, is_obfuscated = deobfuscate_words(pa.array(words))
    assert normalized.to_pylist()[:6] == ["zorkle"] * 4 + ["good", "youre"]
    assert normalized.to_pylist()[7:] == ["", "ünï", "aa", "a"]
    assert np.flatnonzero(is_obfuscated).tolist() == [1, 2, 3]


def test_features_match_hand_computed_values():
    lexicon = Lexicon({4: ["zork"]}, {4: [11.0]}, (-3.0, 2.0))
    texts = pa.array([b"you", b"zorkle", b"YOU big z0rkle! ok", b""])
    _, untargeted, targeted, empty = (
        dict(zip(FEATURES, row)) for row in build_feature_matrix(texts, lexicon)
    )
    assert (
        untargeted["lexicon_density_10"],
        untargeted["lexicon_density_16"],
        untargeted["second_person_proximity"],
    ) == (1, 0, 0)
    assert (
        targeted["second_person_proximity"],
        targeted["obfuscated_hits"],
        targeted["n_words"],
    ) == (0.5, 1, 4)
    assert {targeted[name] for name in FEATURES if name.endswith("_rate")} == {
        0.25
    } and not any(empty.values())
    leave_one_out_features = build_feature_matrix(
        texts, lexicon, np.array([0, 1, 0, 0])
    )
    assert leave_one_out_features[:, FEATURES.index("lexicon_hits_10")].tolist() == [
        0,
        0,
        1,
        0,
    ]


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(0)
    margins = rng.integers(12, size=80).astype(float)
    labels = (rng.random(80) < margins / 12).astype(int)
    levels = np.unique(margins)

    def mean_label(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(mean_label(a, b) for b in levels[levels >= level])
            for a in levels[levels <= level]
        )
        for level in levels
    ]
    assert np.interp(levels, *fit_isotonic(margins, labels)) == pytest.approx(expected)


def test_trees_learn_feature_interaction_and_are_calibrated_on_held_out_rows():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 3))
    true_probs = np.where((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7), 0.85, 0.1)
    model = fit_calibrated_forest(
        features[:6000], (rng.random(6000) < true_probs[:6000]).astype(int)
    )
    assert (
        np.abs(model.probabilities(features[6000:]) - true_probs[6000:]).mean() < 0.05
    )


def test_detects_unseen_and_obfuscated_insults_at_any_position_and_scores_edge_cases(
    spark,
):
    rng = random.Random(0)
    insults_by_id = {
        n: " ".join(rng.choices(INSULTS, k=n % 3 + 1)) * (n % 5 == 0)
        for n in range(100, 400)
    }
    rows = [
        (n, f"{generate_text(n, 40)} {words}") for n, words in insults_by_id.items()
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)] + [
        (100, 1),
        (101, None),
        (None, 1),
        (5000, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        250,
    )
    texts = [
        f"{generate_text(1, 30_000)} quibnut zorkle",
        "you Z0RKED one",
        f"q.u.i.b.n.u.t {generate_text(2, 50)}",
    ]
    unseen_rows = list(enumerate(texts, 500))
    scores = model.score(documents(spark, edge_case_rows() + unseen_rows)).collect()
    assert len(scores) == len(edge_case_rows()) + 3 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.5} == {500, 501, 502}
    clean_df = model.keep_clean(
        documents(
            spark, edge_case_rows() + unseen_rows + [(3, texts[1]), (None, texts[2])]
        )
    )
    assert_same_rows(clean_df, documents(spark, edge_case_rows()))
    assert model.keep_clean(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(20)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs = documents(spark, edge_case_rows())
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {row.score for row in model.score(docs).collect()} == {0} and model.score(
        documents(spark, [])
    ).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores = sorted(queries.toxicity_scores(spark, medium_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    true_labels = {row.doc_id: row.toxic for row in labels.collect()}
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        class_rows = [
            row
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > min_recall
    flipped_labels = [
        (n, toxic ^ (n in held_out_ids)) for n, toxic in true_labels.items()
    ]
    flipped_labels_df = spark.createDataFrame(flipped_labels, "doc_id long, toxic int")
    assert (
        sorted(queries.evaluate_toxicity(docs, flipped_labels_df).collect()) == scores
    )
