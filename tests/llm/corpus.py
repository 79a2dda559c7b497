"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotline.session import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_rank _slice copy count fields fingerprint identity ids key list piece rank rate row score "
    "spans start stream odd.name"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tus ba vel o"
) -> str:
    """Generate seeded random text from words of two to four syllables, mixed with stop words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(rng.choice(["the", "of", word, word, word, word]) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "12 34 !?"),
    (5, "Word"),
    (
        6,
        "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301 a\u00a0b\x1fc \U0001f600 漢字 it's <|endoftext|>\x00",
    ),
    (7, generate_text(7, 30_000)),
    (8, generate_text(8, 80)),
    (8, generate_text(8, 80)),
    (9, generate_text(8, 80).upper()),
    (10, "x" * 5_000),
    (-(2**62), generate_text(11, 40)),
    (None, generate_text(12, 40)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names are likely to collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
