"""Batch tokenization that encodes each distinct word only once.

BPE tokenizers pre-tokenize text with a regex and encode each match independently. This module splits text only where
such a match is guaranteed to end, so concatenating the chunks' token IDs is identical to encoding the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stratafill.llm.arrays import to_binary_column, flatten_binary
from stratafill.llm.tasks import get_or_build_cached

ID_TYPE = np.dtype("<u4")

_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_LENGTH = 32
# Pre-tokenizer pattern used by word-level BPE files. It discards whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin and Cyrillic letters whose normalization does not depend on adjacent characters.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-я"
# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class ChunkEncoder:
    """Encodes text chunk by chunk, storing the results in a bounded cache."""

    def __init__(
        self, encode_chunk: Callable[[bytes], list[int]], may_cut: bool = True
    ):
        self._encode_chunk = encode_chunk
        self._may_cut = may_cut
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and offsets for binary ``texts``, appending ``end_id`` to each text if given."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_column(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, chunk_offsets = flatten_binary(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        encoded = list(map(cache.get, chunks))
        if len(cache) > _CACHED_CHUNKS:
            # Evict every entry that the current batch does not use.
            cache = self._known = {
                chunk: ids
                for chunk, ids in zip(chunks, encoded, strict=True)
                if ids is not None
            }
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            chunk = chunks[index]
            encoded[index] = ids = array("I", self._encode_chunk(chunk)).tobytes()
            if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
                cache[chunk] = ids
        return encoded


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points: whitespace after non-whitespace, and punctuation after an ASCII letter."""
    is_space = (data == 0x20) | (data == 0x0A)
    is_letter = (data | 0x20) - 0x61 < 26
    is_punctuation = (data - 0x21 < 15) | (data - 0x3A < 7)
    is_non_space = data > 0x20
    may_be_unicode_space = np.logical_or.reduce(
        [data[:-1] == byte for byte in _UNICODE_SPACE_BYTES]
    )
    is_non_space[1:] &= ~(may_be_unicode_space & (data[1:] >= 0x80))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary


@dataclass(frozen=True)
class SharedEncoder:
    """A broadcast vocabulary file and the factory that builds an encoder from it."""

    content: Broadcast[bytes]
    build: Callable[[bytes], ChunkEncoder]
    key: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        path: str,
        build: Callable[[bytes], ChunkEncoder],
        variant: str = "",
    ) -> SharedEncoder:
        """Broadcast the file at ``path``. ``variant`` gives encoders built from the same file distinct cache keys."""
        content = Path(path).read_bytes()
        return cls(
            spark.sparkContext.broadcast(content),
            build,
            hashlib.sha256(content).hexdigest() + variant,
        )

    def load(self) -> ChunkEncoder:
        """Return this worker's encoder, whose word cache is reused across tasks."""
        return get_or_build_cached(self.key, lambda: self.build(self.content.value))


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory, name))


def library_encoder(content: bytes) -> ChunkEncoder:
    """Build an encoder from a Hugging Face ``tokenizers`` file. Special token strings are encoded as ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: bytes) -> list[int]:
        return tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    if not _splits_at_safe_boundaries(json.loads(content)):
        return ChunkEncoder(encode_text, may_cut=False)
    translation_table = _letter_encodings(tokenizer)
    tokenize = tokenizer.model.tokenize
    is_plain_word = re.compile(f" ?[{_PLAIN_LETTERS}]+").fullmatch

    def encode_chunk(chunk: bytes) -> list[int]:
        # Pre-tokenization costs three times as much as BPE merging, so pass plain words directly to the model.
        if is_plain_word(word := chunk.decode(errors="replace")):
            return [token.id for token in tokenize(word.translate(translation_table))]
        return encode_text(chunk)

    return ChunkEncoder(encode_chunk)


def _letter_encodings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter, and a word's leading space, to its normalized and pre-tokenized form."""

    def pre_tokenize(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        ((piece, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return piece

    letters = re.findall(
        f"[{_PLAIN_LETTERS}]", "".join(map(chr, range(ord(max(_PLAIN_LETTERS)) + 1)))
    )
    return {ord(" "): pre_tokenize(" a").removesuffix("a")} | {
        ord(letter): pre_tokenize(letter) for letter in letters
    }


def _splits_at_safe_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is known to end a token at every safe boundary. If not, texts are encoded whole."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config.get(component)
            else []
        )

    def is_safe_normalizer(step: dict) -> bool:
        collapses_whitespace = step["type"] == "Replace" and (
            step["pattern"],
            step["content"],
        ) == ({"Regex": r"\s+"}, " ")
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    def is_safe_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_safe_splitter(step: dict) -> bool:
        if step["type"] == "Split":
            return (step["pattern"], step["behavior"], step["invert"]) == (
                {"Regex": _WORD_PATTERN},
                "Removed",
                True,
            )
        return is_safe_byte_level(step) and step.get("use_regex", True)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and is_safe_splitter(pre_tokenizers[0])
        and all(map(is_safe_byte_level, pre_tokenizers[1:]))
        and all(map(is_safe_normalizer, get_steps("normalizer", "normalizers")))
        and all(token["special"] for token in config.get("added_tokens", []))
    )
