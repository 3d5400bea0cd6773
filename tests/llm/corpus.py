"""Small test corpora. All words and texts are synthetic, including the malformed ones."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_WORDS = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES[::3] for c in ("", "n", "té")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003spaces \x1c \x85 \0 \ufeff stay inside",
    "ÀÉÎ İstanbul ſ \N{KELVIN SIGN} 旅館 \U0001f334 e\u0301 \U000f0000",
    "<|endoftext|> a  <|endoftext|>\n\n<|endoftext|> <s></s> <unk> ▁▁a▁",
    "it's 'll we're... x's.'s\r\n\r\n  \n a\n\n\nb ",
]

# Column names that the operators use for outputs or intermediate values.
CONFLICTING_COLUMNS = (
    "row_key secrets kept score failure_bits n_words n_tokens component_id item item_id match ids "
    "length offset col size _salt _slot a.b`c"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    words = [_WORDS[int(len(_WORDS) * rng.random() ** 3)] for _ in range(n_words)]
    return " ".join(word + "." * (n % 11 == 10) for n, word in enumerate(words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` random words, each with one of three placeholder words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"other{rng.randrange(3)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a DataFrame from texts (IDs start at 0) or ``(doc_id, text[, source])`` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, None, *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows_with_ids
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, duplicate rows, duplicate IDs and nulls."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(100, 30_000)),
        *[(101, generate_text(101))] * 3,
        (102, generate_text(102)),
        (102, generate_text(103)),
        (None, generate_text(104), None),
        (None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )
