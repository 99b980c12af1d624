"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.llm.tables import SCHEMAS

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted kept size count rank total row row_id row_hash node root bucket stratum file row_no digest "
    "start length spans lines copies target data shard _salt _hot _band _metadata"
).split()

_SYLLABLES = "an be ci do el fa gu hi jo ka lu mi no pe ra si tu ve ñe ör".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: list[str | None],
    sources: list[str | None] | None = None,
) -> DataFrame:
    """Create a DataFrame with one document per text and IDs starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "xx", source, 0)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


# Covers nulls in every column; empty, blank, very long and duplicate texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 90), "xx", "web", 1),
    (2, generate_text(2, 90), None, None, None),
    (2, generate_text(2, 90), None, None, None),
    (3, None, "xx", "web", None),
    (4, "", "xx", "", 0),
    (5, " \t\n\x0b\x0c\r", "yy", "books", 6),
    (-6, generate_text(1, 90), "yy", "books", 1),
    (2**62, generate_text(7, 150_000), "xx", "web", 1),
    (None, generate_text(8, 90) + " 😀 é\x00", "xx", "web", 1),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    docs = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMAS["documents"])
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
