"""Small test corpora. All text, including the low-quality and toxic samples, is synthetic."""

import random
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from stratafill.llm.tokenizing import vocabulary_file

_STOP_WORDS = {
    "en": "the of and to in is that it was for".split(),
    "de": "der die und zu den das von mit".split(),
}
_SYLLABLES = {
    "en": "ba ter mon li sho ing er pla".split(),
    "de": "ung keit sch ä ver ge lich ß".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "two Words",
    "it's   WE'LL don't  \n\n  end.  ",
    "no\u00a0break \u00a0 \u3000 wide\u2003 \u2028\n\u0085 spaces\x1c \x1f.",
    "ÉCOLE İstanbul ΟΔΟΣ. e\u0301 \u0301 a=\u0338 漢字かな 🙂🙂 ١٢٣ 12345,678",
    "zero\x00 bytes\x00\x00 " * 12,
    "a <|endoftext|> b<|startoftext|>",
    "x" * 3000,
    "ab " * 700,
    "same line\nsame line\n \n \nother #*$%&|<>\nsame line\r\nsame line",
]


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of synthetic words mixed with about 40% stop words from ``lang``."""
    rng = random.Random(seed)
    words = []
    for index in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        word = rng.choice(_STOP_WORDS[lang]) if rng.random() < 0.4 else synthetic_word
        words.append({0: word.capitalize(), 11: word + "."}.get(index % 12, word))
    return " ".join(words)


def edge_case_rows():
    """Return (id, text) rows with unusual and long texts, a duplicate row, and duplicate, NULL and extreme IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
                generate_text(2, 150),
                generate_text(3, 40),
                generate_text(2, 150),
            ]
        )
    )
    return [
        *rows,
        rows[-2],
        (3, generate_text(4, 60)),
        (None, generate_text(3, 40)),
        (-(2**63), "first"),
        (2**63 - 2, generate_text(4, 70)),
    ]


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from (id, text[, lang]) rows, plus columns that collide with the operators' column names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    colliding_cols = "text_hash score kept count order version group block start label fingerprint n_words other".split()
    table = pa.table(
        columns
        | {
            name: pa.array(["clash"] * len(rows), pa.string())
            for name in colliding_cols
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, text):
    """Return the expected token IDs by encoding the full text directly with the tokenizers library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
