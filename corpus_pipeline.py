"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage except the last
preserves the input columns, including any extra ones. All stages process the full text without truncation.

Null text is treated as empty: it gets an average quality score, is an exact duplicate of any other empty text, has no
near-duplicates, is never sampled into the mix, and produces no tokens. Both deduplication stages reduce identical rows
to one, and the other stages treat them identically. A null source forms its own group, and a row with a null ID is
never a near-duplicate. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from guarded_lake.llm.byte_bpe import ByteBpe, tokenize
from guarded_lake.llm.corpus import read_documents
from guarded_lake.llm.exact_dedup import drop_exact_duplicates
from guarded_lake.llm.jaccard.join import drop_near_duplicates
from guarded_lake.llm.mixing import plan_mix
from guarded_lake.llm.quality import drop_low_quality, read_training_labels
from guarded_lake.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a full or partial document in the mix, preserving the document ID."""
    return plan_mix(docs).texts().withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning token IDs, the token count, and digests that verify round-trip decoding."""
    return tokenize(docs, ByteBpe.from_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("mix", mix_sources),
    ("tokenize", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
