"""Small synthetic corpora for the operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "bucket class_id content copies draw group ids kept lane length member offset path place rank"
    " row run score shared signature size spans start"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words so that texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu ná pé rï sö tu vy 語 文".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and long texts, duplicate rows, and null, duplicate and extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, generate_text(4, 60_000)),
        (5, generate_text(5, 80)),
        (5, generate_text(5, 80)),
        (6, generate_text(6, 50)),
        (6, generate_text(7, 50)),
        (None, generate_text(5, 80)),
        (None, None),
        (-(2**63), "a" * 3_000),
        (2**63 - 1, "it's    two\r\n\r\n lines \x00 🙂 <|endoftext|> 12,5   end  "),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a `doc_id`/`text` DataFrame with extra null columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )
