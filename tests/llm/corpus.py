"""Factories for small test corpora. All words, texts and labels are synthetic."""

import random
from itertools import accumulate, product

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34",
    "Ünï ÇÖDÉ 😀 中文 \x85\xa0",
    "a\x00b\\",
    "same text",
    "same text",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate text whose word frequencies follow Zipf's law."""
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` words in the text with random vocabulary words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def insert_passage(text: str, passage: str, seed: int) -> str:
    words = text.split()
    words.insert(random.Random(seed).randint(0, len(words)), passage)
    return " ".join(words)


def make_documents(spark, texts, **columns):
    """Create a document DataFrame with IDs starting at 0 and optional constant string columns."""
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"`{name}` string" for name in columns)]
    )
    return spark.createDataFrame(
        [(n, text, *columns.values()) for n, text in enumerate(texts)], schema
    ).coalesce(3)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
