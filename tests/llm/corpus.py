"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ün".split()

# Covers null and blank text, unusual whitespace, multibyte characters, duplicate rows, and null, negative or shared IDs.
EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\n\v\f\r"),
    (9_004, "one"),
    (9_005, "Two  WORDS\n"),
    (9_006, "no break em\x1cfile\x85next \x00 İstanbul ſ K 漢字 🙂👩‍👩‍👧"),
    (9_007, "a row that is repeated"),
    (9_007, "a row that is repeated"),
    (9_008, "two texts that"),
    (9_008, "share one id between them"),
    (None, "a text without an id"),
    (None, None),
    (-5, "a negative id"),
]


def generate_prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: str = "", more: str = ""
) -> DataFrame:
    """Build a (doc_id, text) DataFrame in up to three partitions, with a dummy column for each name in ``clashing``."""
    docs_df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{more}"
    ).coalesce(3)
    return docs_df.withColumns({name: lit("extra") for name in clashing.split()})
