"""Language identification using prediction by partial matching (PPM, escape method C, with exclusions).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, plus an
escape cost for each longer context. The model is static, so a byte's cost depends only on the bytes before it. The
predicted language is the one with the shortest code length for the whole text.

A context and the byte after it form an n-gram, packed into an integer with the last byte least significant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, struct, when

from guarded_lake.llm.batches import (
    RUN_BYTES,
    map_texts,
    find_run_starts,
    get_utf8_buffers,
)
from guarded_lake.llm.corpus import in_fold, null_to_empty, read_documents
from guarded_lake.llm.training import sample_labelled_texts

UNDETERMINED = "und"
NGRAM_ORDER = 4
SAMPLE_DOCS = 8000
SAMPLE_BYTES = 16 << 20

_MAX_ORDER = 6
# Pads the context before the start of a text. This byte never occurs in UTF-8.
_START_PADDING_BYTE = 0xFF
_PREDICTION_SCHEMA = "lang string, score double, bits double"


@dataclass(frozen=True)
class _TreeLevel:
    """The sorted context tree nodes for one context length, and the n-grams observed in them.

    A node has `total` observations of `kinds` distinct bytes. Those bytes account for `excluded` of its parent's total.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """The PPM model of one language, built from the counts of its highest-order n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        for length in range(order + 1):
            suffixes, suffix_indices = np.unique(
                _ngram_suffix(ngrams, length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_indices, counts)
            node_starts = find_run_starts(suffixes >> 8)
            parent_counts = np.zeros(len(suffixes))
            if length:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _ngram_suffix(suffixes, length))
                ]
            total = np.add.reduceat(suffix_counts, node_starts)
            excluded = np.add.reduceat(parent_counts, node_starts)
            distinct_counts = np.diff(node_starts, append=len(suffixes))
            self._levels.append(
                _TreeLevel(
                    suffixes,
                    suffix_counts,
                    suffixes[node_starts] >> 8,
                    total,
                    distinct_counts,
                    excluded,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self._levels))):
            (rows,) = np.nonzero(is_pending)
            suffixes = _ngram_suffix(ngrams[rows], length + 1)
            node, has_node = _search_sorted(level.contexts, suffixes >> 8)
            rows, node = rows[has_node], node[has_node]
            ngram_indices, is_seen = _search_sorted(level.grams, suffixes[has_node])
            symbol_counts = np.where(
                is_seen, level.counts[ngram_indices], level.kinds[node]
            )
            bits[rows] += np.log2(
                (level.total[node] - excluded[rows] + level.kinds[node]) / symbol_counts
            )
            excluded[rows], is_pending[rows] = level.excluded[node], ~is_seen
        bits[is_pending] += np.log2(256 - self._levels[0].kinds[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: Mapping[str, ContextTree]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely `lang`, its probability `score` and its code length `bits`.

        The prior is uniform, and ties are broken alphabetically. The result is 'und' with score 0 if the text is
        null or has no letters, or if the model has no languages.
        """
        unknown = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
        if not self.trees:
            return unknown
        prediction = map_texts(text, lambda: self._verdicts, _PREDICTION_SCHEMA)
        return when(null_to_empty(text).rlike(r"\p{L}"), prediction).otherwise(unknown)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits per text and language. Each distinct n-gram is scored once per batch."""
        data, offsets = get_utf8_buffers(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for start, ngrams in _iter_ngram_batches(data, offsets, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams, rank = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            ngram_indices = rank[encoded.indices.to_numpy()]
            batch_offsets = (offsets - start).clip(0, len(ngrams))
            (rows,) = np.nonzero(np.diff(batch_offsets))
            for lang_index, tree in enumerate(self.trees.values()):
                bits[rows, lang_index] += np.add.reduceat(
                    tree.bits(distinct_ngrams)[ngram_indices], batch_offsets[rows]
                )
        return bits

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        predicted_langs = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        probabilities = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return pa.StructArray.from_arrays(
            [predicted_langs, probabilities, min_bits], ["lang", "score", "bits"]
        )


def fit_language_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on rows of `doc_id`, `text` and `lang`.

    Training uses a sample of `sample_docs` whole texts and about `sample_bytes`, split equally across languages, which
    also bounds the model size. Rows with a null id, a null language or no text are skipped, duplicate rows count once,
    and other columns are ignored.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must lie in 0 to {_MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["label"].unique():
                for _, ngrams in _iter_ngram_batches(
                    *get_utf8_buffers(
                        batch["text"].filter(pc.equal(batch["label"], lang))
                    ),
                    order,
                ):
                    distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(lang, len(distinct_ngrams)),
                            "gram": distinct_ngrams,
                            "count": counts,
                        }
                    )

    labels_df = docs.selectExpr("doc_id", "string(lang) AS label")
    num_languages = max(docs.agg(count_distinct("lang")).first()[0], 1)
    sample_df = sample_labelled_texts(
        docs,
        labels_df,
        math.ceil(sample_docs / num_languages),
        math.ceil(sample_bytes / num_languages),
    )
    partial_counts_df = sample_df.select("label", "text").mapInArrow(
        count_ngrams, "label string, gram bigint, count bigint"
    )
    ngram_counts = (
        partial_counts_df.groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(ngram_counts["label"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.field("label") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the two thirds that aren't held out."""
    docs = read_documents(spark, sf_dir)
    is_held_out = in_fold(1, 3)
    prediction = fit_language_model(docs.filter(~is_held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "verdict.lang AS lang_pred", "verdict.score"
    )


def _iter_ngram_batches(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bounded (start, n-grams) batches of the longest n-gram ending at each byte. None crosses a text boundary."""
    for start in range(0, len(data), RUN_BYTES):
        end = min(start + RUN_BYTES, len(data))
        window = np.concatenate(
            [
                np.zeros(max(order - start, 0), np.uint8),
                data[max(start - order, 0) : end],
            ]
        )
        ngram_bytes = np.zeros((end - start, 8), np.uint8)
        for lag in range(order + 1):
            ngram_bytes[:, lag] = window[order - lag : len(window) - lag]
        for position in range(order):
            rows = offsets + position - start
            ngram_bytes[
                rows[(rows >= 0) & (rows < len(ngram_bytes))], position + 1 : order + 1
            ] = _START_PADDING_BYTE
        yield start, ngram_bytes.view("<i8").ravel()


def _ngram_suffix(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
