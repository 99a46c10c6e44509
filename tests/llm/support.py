"""Synthetic test texts and brute-force reference implementations of shared operator logic."""

import random
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.literals import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé \U0001f9ec 漢字 x",
    "a\x00b\r\nc\x0bd",
    "\n\nline\n\n",
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return literal_rows(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share almost no n-grams."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "lo",
        "mi",
        "ne",
        "ru",
        "sé",
        "ta",
        "vo",
        "ki",
        "do",
        "fen",
        "gar",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, count: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    labels = list(range(num_nodes))
    for right in range(num_nodes):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(left, right):
                low, high = sorted((labels[left], labels[right]))
                labels = [low if label == high else label for label in labels]
    return labels
