"""Readers for the corpus tables, and shared word patterns and text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count

from guarded_lake.sources.inputs import read_input

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_input(spark, data_dir, "documents")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return read_input(spark, data_dir, "pages")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold`, one of `num_folds` deterministic folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
