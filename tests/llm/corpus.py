"""Synthetic documents and pure-Python reference implementations for testing the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillstar.llm.tokens import Vocabulary
from tillstar.llm.words import STOP_WORDS, WORD_PATTERN

SCHEMA = "doc_id bigint, text string, source string"


def generate_text(seed: int, length: int) -> str:
    """Generate sentences of random pseudo-words mixed with about one third stop words."""
    rng, words = random.Random(seed), []
    for position in range(length):
        pseudo_word = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choice(STOP_WORDS[:22]) if rng.random() < 1 / 3 else pseudo_word
        words.append(word + "." * (position % 12 == 11))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(
        [(*row, "web")[:3] for row in rows], SCHEMA
    ).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' intermediate and output columns."""
    names = "size kept place marks variant content copies target length shard n_words words _lane _passenger3 a.b"
    return docs.selectExpr("*", *(f"'my {name}' AS `{name}`" for name in names.split()))


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def word_ngrams(text: str | None, n: int) -> list[tuple[str, ...]]:
    words = split_words(text)
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles(text: str | None, shingle_words: int) -> set[tuple[str, ...]]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return set(word_ngrams(lowercased, shingle_words)) or {
        tuple(split_words(lowercased))
    } - {()}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(Vocabulary().path)


def token_ids(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


# Covers nulls in every column, blank and very long texts, non-ASCII text, a duplicate row and two texts sharing an id.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 120), "web"),
    (1, generate_text(1, 120), "web"),
    (2, None, "web"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c", "books"),
    (5, generate_text(5, 60_000), "books"),
    (6, "Ünï cödé 世界 🙂 x\x00y", None),
    (7, generate_text(7, 80), "web"),
    (7, generate_text(8, 90), "news"),
    (None, generate_text(9, 70), "news"),
    (None, None, None),
    (-(2**62), "x" * 20_000, "web"),
    (2**62, generate_text(1, 120), "books"),
]
