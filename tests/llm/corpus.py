"""Helpers for building small test corpora. All words and documents are synthetic."""

import random

from pyspark.sql.types import StructType

from roadair.session import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "bar", "on", "zi", "ñe", "po", "wa")


def table(spark, schema: str, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def words(seed, n_words: int, syllables=SYLLABLES) -> list[str]:
    """Generate `n_words` random words, deterministic for a given `seed`."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words: int, syllables=SYLLABLES) -> str:
    """Generate a string of `n_words` space-separated random words."""
    return " ".join(words(seed, n_words, syllables))


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return `text` with up to `n_edits` words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for word in words((seed, "edit"), n_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "\x00\x00 İß\u00a0ǅ 😀 e\u0301\n\n漢字",
    "a" * 70_000,
    "la " * 30_000,
    generate_text("long", 110_000),
]
