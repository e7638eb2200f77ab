"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from guarded_lake.session import create_local_df

SYLLABLES = {
    "north": "th er in an ing sh ou ble wh ed".split(),
    "south": "ción ñ ado os ue ll ar mi í ez".split(),
    "east": "ка ми ро ст не ва ли то ши бу".split(),
}

# Names that the operators use for their intermediate columns.
_CONFLICTING_COLUMN_NAMES = (
    "key size content slot page bucket score rank label draw digest shingles component count offset block row "
    "identity host path rule verdict findings tokens payload sha256 vector norm lists parts _key_hash"
).split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' intermediate columns."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
