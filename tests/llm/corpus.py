"""Generators for small test corpora. All words, including the toxic ones, are synthetic."""

import random

from tests.helpers import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "copies",
    "lines",
    "deleted",
    "digest",
    "score",
    "class_id",
    "count",
]
TOXIC_WORDS = ["grubnik", "snotwag", "dregmop", "blurtface", "muckwit"]

_SYLLABLES = "ka lo mi ne su ta ré vo zu pi an el or ü sh th".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def add_toxic_words(rng: random.Random, text: str, num_words: int = 3) -> str:
    tokens = text.split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=num_words):
        tokens.insert(rng.randint(0, len(tokens)), toxic_word)
    return " ".join(tokens)


def documents(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples.

    Includes ``CONFLICTING_COLUMNS`` to expose column name collisions in the operators.
    """
    full_rows = [
        (doc_id, text, None, source[0] if source else "web", None, *CONFLICTING_COLUMNS)
        for doc_id, text, *source in rows
    ]
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return make_dataframe(spark, full_rows, schema).repartition(num_partitions)


def generate_edge_case_texts(
    rng: random.Random, num_texts: int, runs_per_text: int
) -> list[str]:
    """Generate texts from variable-length runs of characters that tokenizers treat specially."""
    fragments = [
        *"ab'sSlt 19.,-\n\t\r",
        "'ll",
        "'re",
        "the",
        "é",
        "e\u0301",
        "ß",
        "中",
        "。",
    ]
    fragments += ["\xa0", "\u2003", "\u2028", "\x1c", "\x85", "\0", "▁", "😀"]
    fragments += ["٣", "½", "<s>", "<|endoftext|>"]
    return [
        "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 3, 25])
            for _ in range(runs_per_text)
        )
        for _ in range(num_texts)
    ]
