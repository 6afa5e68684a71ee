"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafill.llm.arrays import (
    to_binary_column,
    flatten_binary,
    lengths_to_offsets,
    parent_indices,
)
from stratafill.llm.texts import TokenizedTexts, as_strings, split_words

# Forms of "you" in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "yourselves", "youre", "u", "ur"),
    *("tu", "toi", "ton", "tes", "vous", "votre", "vos"),
    *("dich", "dir", "dein", "deine", "euch", "euer"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)
# Leetspeak substitutions used to evade filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Evidence (log-likelihood ratio) thresholds. A word counts toward every tier whose threshold it meets.
EVIDENCE_TIERS = (4, 6, 10, 16)
# Words are matched exactly (0) and by prefix to cover inflected forms.
STEM_LENGTHS = (0, 4, 5, 6, 7)

FEATURES = (
    *(
        f"lexicon_{measure}_{tier}"
        for tier in EVIDENCE_TIERS
        for measure in ("hits", "density")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
    "n_words",
)

# Assumed probability that a document is toxic, given that it contains an abusive term.
_PRECISION = 0.95
_MAX_VOTES = 3
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(
        "".join(LOOKALIKES).encode(), "".join(LOOKALIKES.values()).encode()
    ),
    np.uint8,
)


class TermOccurrences(NamedTuple):
    """Sorted, distinct (text, form) index pairs, where ``form`` indexes the normalized word ``forms``."""

    text: np.ndarray
    form: np.ndarray
    forms: pa.StringArray

    def votes(
        self, length: int
    ) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
        """Return stems of ``length``, text indices, stem indices and votes (one per form, up to ``_MAX_VOTES``)."""
        terms = stems(self.forms, length).dictionary_encode()
        pairs, n_forms = np.unique(
            self.text << 32 | terms.indices.to_numpy()[self.form], return_counts=True
        )
        return (
            terms.dictionary,
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            np.minimum(n_forms, _MAX_VOTES),
        )


class Lexicon(NamedTuple):
    """Abusive terms and their evidence scores, keyed by stem length, plus the clean and toxic vote weights."""

    terms: dict[int, list[str]]
    evidence: dict[int, list[float]]
    votes: tuple[float, float]

    def covers(self, words: pa.StringArray) -> np.ndarray:
        """Return a mask of the normalized words that match the lexicon, exactly or by stem."""
        match_masks = [self._find(words, length) >= 0 for length in self.terms]
        return np.logical_or.reduce([np.zeros(len(words), bool), *match_masks])

    def weigh(
        self, occurrences: TermOccurrences, training_labels: np.ndarray | None
    ) -> np.ndarray:
        """Return each occurrence's maximum word or stem evidence, excluding its text's votes if labels are given."""
        max_evidence = np.full(len(occurrences.text), -np.inf)
        for length in self.terms:
            term_indices = self._find(occurrences.forms, length)[occurrences.form]
            matches = np.flatnonzero(term_indices >= 0)
            evidence = np.array(self.evidence[length])[term_indices[matches]]
            if training_labels is not None:
                text_indices = occurrences.text[matches]
                _, pair_indices, n_forms = np.unique(
                    text_indices << 32 | term_indices[matches],
                    return_inverse=True,
                    return_counts=True,
                )
                evidence -= (
                    np.minimum(n_forms, _MAX_VOTES)[pair_indices]
                    * np.array(self.votes)[training_labels[text_indices]]
                )
            max_evidence[matches] = np.maximum(max_evidence[matches], evidence)
        return max_evidence

    def _find(self, words: pa.StringArray, length: int) -> np.ndarray:
        return (
            pc.index_in(stems(words, length), pa.array(self.terms[length], pa.string()))
            .fill_null(-1)
            .to_numpy()
        )


def document_log_likelihood_ratios(
    n_toxic: int, n_documents: int
) -> tuple[float, float]:
    """Return the log-likelihood ratios (abusive vs. neutral) for a term occurring in a clean and a toxic document."""
    base_rate = min((n_toxic + 0.5) / (n_documents + 1), 0.5)
    return math.log((1 - _PRECISION) / (1 - base_rate)), math.log(
        _PRECISION / base_rate
    )


def deobfuscate_words(vocabulary: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return deobfuscated words containing only lowercase letters, and a mask of those that were obfuscated.

    Handles leetspeak ("1d1ot"), inserted separators ("i.d.i.o.t") and repeated characters ("idiooot").
    """
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), ".,;:!?\"'()[]")
    data, offsets = flatten_binary(trimmed)
    data = _DEOBFUSCATION_TABLE[data]
    is_repeat = np.append(
        np.concatenate(([False], data[1:] == data[:-1]))[: len(data)] & (data < 0x80),
        False,
    )
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[:-1]
    collapsed = to_binary_column(
        data[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    ).view(pa.string())
    is_non_alpha = pc.invert(pc.utf8_is_alpha(collapsed))
    letters = pc.replace_substring_regex(
        collapsed.filter(is_non_alpha), r"[^\p{L}\p{M}]+", ""
    )
    normalized = pc.replace_with_mask(collapsed, is_non_alpha, letters)
    changed_indices = np.flatnonzero(
        pc.not_equal(normalized, trimmed).to_numpy(zero_copy_only=False)
    )
    is_obfuscated = np.zeros(len(normalized), bool)
    is_standard_spelling = pc.match_substring_regex(
        trimmed.take(changed_indices), r"^(\P{L}*|\p{L}+['’-]\p{L}+)$"
    )
    is_obfuscated[changed_indices] = ~is_standard_spelling.to_numpy(
        zero_copy_only=False
    )
    return normalized, is_obfuscated


def stems(words: pa.StringArray, length: int) -> pa.StringArray:
    """Return the first ``length`` characters of each word, or the whole word if ``length`` is 0."""
    return pc.utf8_slice_codeunits(words, 0, length) if length else words


def build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, training_labels: np.ndarray | None = None
) -> np.ndarray:
    """Build one row of ``FEATURES`` for each binary text.

    Pass ``training_labels`` for texts that the lexicon was trained on. Each text's own votes are then subtracted from
    the evidence (leave-one-out), so its features resemble those of an unseen text.
    """
    words = split_words(as_strings(texts))
    text_indices = parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    normalized, is_obfuscated = deobfuscate_words(words.vocabulary)

    def find_positions(vocabulary_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocabulary_mask)[words.codes])

    def count(positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices[positions], weights, len(n_words))

    def rate(positions: np.ndarray) -> np.ndarray:
        return count(positions) / np.maximum(n_words, 1)

    hit_positions = find_positions(lexicon.covers(normalized))
    forms = normalized.take(words.codes[hit_positions]).dictionary_encode()
    pairs, pair_indices = np.unique(
        text_indices[hit_positions] << 32 | forms.indices.to_numpy(),
        return_inverse=True,
    )
    evidence = lexicon.weigh(
        TermOccurrences(pairs >> 32, pairs & 0xFFFFFFFF, forms.dictionary),
        training_labels,
    )[pair_indices]
    hits_by_tier = [hit_positions[evidence >= tier] for tier in EVIDENCE_TIERS]
    pronoun_positions = find_positions(
        pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS))
    )
    return np.column_stack(
        (
            *(measure(hits) for hits in hits_by_tier for measure in (count, rate)),
            rate(pronoun_positions),
            count(
                hits_by_tier[1],
                _second_person_proximity(
                    words, text_indices, hits_by_tier[1], pronoun_positions
                ),
            ),
            rate(find_positions(pc.utf8_is_upper(words.vocabulary))),
            rate(find_positions(pc.invert(pc.utf8_is_alnum(words.vocabulary)))),
            rate(find_positions(pc.match_substring_regex(words.vocabulary, "[!?]"))),
            rate(find_positions(is_obfuscated)),
            count(hits_by_tier[1], is_obfuscated[words.codes[hits_by_tier[1]]]),
            n_words,
        )
    ).astype(np.float64)


def _second_person_proximity(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    hits: np.ndarray,
    pronoun_positions: np.ndarray,
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest other second-person pronoun in its text, or 0 if none."""
    padded_positions = np.concatenate(([-1], pronoun_positions, [len(text_indices)]))
    prev_pronoun = padded_positions[np.searchsorted(padded_positions, hits) - 1]
    next_pronoun = padded_positions[
        np.searchsorted(padded_positions, hits, side="right")
    ]
    prev_proximity = (prev_pronoun >= words.offsets[text_indices[hits]]) / (
        hits - prev_pronoun
    )
    return np.maximum(
        prev_proximity,
        (next_pronoun < words.offsets[text_indices[hits] + 1]) / (next_pronoun - hits),
    )
