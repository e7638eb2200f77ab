"""A compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad text. A text's compression gain is the number of bytes
saved by the good dictionary over the bad one, per input byte. Logistic calibration maps the gain to the probability
that the text is good. The calibration is fitted by cross-validation, with duplicates assigned to the same fold, so no
labelled text is scored by a dictionary that was trained on it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, octet_length

from guarded_lake.llm.batches import map_texts
from guarded_lake.llm.corpus import in_fold, null_to_empty, read_documents
from guarded_lake.llm.training import Calibration, sample_labelled_texts
from guarded_lake.sources.inputs import read_input

QUALITY_THRESHOLD = 0.3
SAMPLE_DOCS = 3000
SAMPLE_BYTES = 12 << 20

_DICTIONARY_BYTES = 64 << 10
_COMPRESSION_LEVEL = 3
# Compress the full text in chunks, because a long text soon matches its own content instead of the dictionary.
_CHUNK_BYTES = 1024
# Smooth each score with a prior of this many bytes of average text, because short texts give noisy estimates.
_PRIOR_BYTES = 256
_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """The good and bad dictionaries, the mean saving per input byte with the good one, and the calibration."""

    good: bytes
    bad: bytes
    usual_saving: float
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty text gets the score of average text."""
        good_dict, bad_dict = self.good, self.bad

        def make_batch_scorer() -> Callable[[pa.Array], pa.Array]:
            scorer = _make_savings_scorer(good_dict, bad_dict)
            return lambda texts: pa.array(
                scorer(texts.cast(pa.large_binary()).to_pylist())
            )

        saved_bytes = map_texts(text, make_batch_scorer, "bigint")
        size = octet_length(null_to_empty(text))
        return self.calibration.probability(
            _compression_gain(saved_bytes, size, self.usual_saving)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `quality` of 1 (good) or 0 (bad) in `labels`.

    Each class is sampled down to at most `sample_docs` texts and about `sample_bytes`, then reweighted to its true
    proportion. Other labels, null ids and empty texts are skipped, duplicate rows count once, and other columns are
    ignored. A class without examples gets an empty dictionary. With no examples at all, every score is 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS label"
    )
    sample = (
        sample_labelled_texts(docs, valid_labels, sample_docs, sample_bytes)
        .toArrow()
        .sort_by("draw")
    )
    class_counts = dict(
        valid_labels.groupBy("label").agg(count_distinct("doc_id")).collect()
    )
    if not sample.num_rows:
        return QualityModel(b"", b"", 0.0, Calibration())
    texts = sample["text"].cast(pa.large_binary()).to_numpy()
    is_good = sample["label"].to_numpy()
    weights = np.zeros(len(texts))
    folds = np.array([zlib.crc32(text) % _FOLDS for text in texts])
    for label, sample_count in zip(*np.unique(is_good, return_counts=True)):
        weights[is_good == label] = class_counts[label] / sample_count

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        good = _distinct_lines(texts[train_mask & is_good])
        bad = _distinct_lines(texts[train_mask & ~is_good])
        return _train_dictionary(good, without=bad), _train_dictionary(
            bad, without=good
        )

    saved_bytes = np.zeros(len(texts))
    sizes = np.array([len(text) for text in texts])
    for fold in range(_FOLDS):
        saved_bytes[folds == fold] = _make_savings_scorer(
            *train_dictionaries(folds != fold)
        )(texts[folds == fold])
    mean_saving = float(weights @ saved_bytes / (weights @ sizes))
    calibration = Calibration.fit(
        _compression_gain(saved_bytes, sizes, mean_saving),
        is_good,
        weights / weights.mean(),
    )
    return QualityModel(
        *train_dictionaries(np.ones(len(texts), bool)), mean_saving, calibration
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit a model to `labels` and keep the rows that score at least `threshold`, with all their columns."""
    return docs.filter(fit_quality_model(docs, labels).score("text") >= threshold)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in `data_dir`, excluding the 20% holdout set."""
    return read_input(spark, data_dir, "labels").filter(~_is_held_out())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether its label was held out from training."""
    docs = read_documents(spark, sf_dir)
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _compression_gain(
    saved: Column | np.ndarray, size: Column | np.ndarray, mean_saving: float
) -> Column | np.ndarray:
    """Return the bytes saved as a percentage of the text's size, smoothed towards `mean_saving`."""
    return 100 * (saved + _PRIOR_BYTES * mean_saving) / (size + _PRIOR_BYTES)


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )


def _distinct_lines(texts: Iterable[bytes]) -> dict[bytes, None]:
    return dict.fromkeys(line for text in texts for line in text.splitlines())


def _train_dictionary(lines: Iterable[bytes], without: Container[bytes]) -> bytes:
    """Train a zstandard dictionary on the `lines` that are not in `without`.

    Lines shared by both classes are excluded: if such a line ended up in only one dictionary, it would dominate the
    score of every short text containing it. Short segments suit word-sized matches. If there is too little text to
    train on, the raw text is used as the dictionary.
    """
    chunks = list(
        _iter_chunks(b"\n".join(line for line in lines if line not in without))
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=32, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)


def _make_savings_scorer(
    good_dict: bytes, bad_dict: bytes
) -> Callable[[Iterable[bytes]], np.ndarray]:
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        ).compress
        for content in (good_dict, bad_dict)
    )

    def compute_savings(texts: Iterable[bytes]) -> np.ndarray:
        savings = (
            sum(
                len(compress_bad(c)) - len(compress_good(c)) for c in _iter_chunks(text)
            )
            for text in texts
        )
        return np.fromiter(savings, np.int64)

    return compute_savings
