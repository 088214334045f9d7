"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm.arrays import WORD_PATTERN

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document outcome numbers number first line digest leader leads node component key size count kept n_words "
    "base_failed outliers symbols shard token_ids n_tokens spans score seed owner item_ids host rule verdict a.b "
    "tree leaf claimed position width id row block proof conversation step edit copies chunk fault blocks lines stub"
).split()
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "It's   we'll  I'M  x \n y\t\tz  \n\n end  ",
    " leading, and trailing ",
    "caf\u00e9 cafe\u0301 \u0301x \u0130stanbul \u039f\u0394\u039f\u03a3 \u03a3 \u00df",
    "\u65e5\u672c\u8a9e \u306e\u3000 \u6587 \U0001f600\U0001f600 \u00a0 \u2028 x\u0085 \u00e9 \x1c \x00 y",
    "12345 67,890.5 \u00b2 \u0663",
    "a  <|endoftext|> b<|endoftext|>c <|ENDOFTEXT|> <|startoftext|>  d",
    " " + "a" * 3001 + " " * 700 + "=" * 900 + "ab" * 600,
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba ce di fo gu han jel kim lor mus nat pe",
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = generate_text(
            rng.getrandbits(32), n_added
        ).split()
    return " ".join(words)


def make_shared_passage_texts(count: int, n_prefix_words: int = 60) -> list[str]:
    """Return texts that end in the same passage, then a near-duplicate of each that shares no other word 5-gram."""
    prefixes = [
        generate_text(seed, n_prefix_words).split()
        for seed in range(5000, 5000 + count)
    ]
    prefixes += [
        [f"{word}x" if i % 4 == 3 else word for i, word in enumerate(prefix)]
        for prefix in prefixes
    ]
    return [" ".join([*prefix, generate_text(4999, 90)]) for prefix in prefixes]


def split_words(text: str | None) -> list[str]:
    return regex.findall(WORD_PATTERN, (text or "").lower())


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from texts (assigned ids from 0) or `(doc_id, text[, lang[, source]])` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


# Covers nulls in every column, empty and long texts, a duplicate row, a duplicate id and a duplicate text.
EDGE_CASE_ROWS = [
    (7, generate_text(1, 60)),
    (7, generate_text(1, 60)),
    (7, generate_text(2, 50)),
    (9, generate_text(1, 60)),
    (None, generate_text(3, 40)),
    (None, None, None, None),
    (3, None),
    (4, ""),
    (-5, generate_text(4, 45), None, "web"),
    (6, generate_text(5, 45), "en", None),
    (1 << 40, generate_text(6, 40_000)),
    (8, " \n-- \n"),
]
