"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    tanh,
    xxhash64,
)

from guarded_lake.llm.frames import NarrowTable, join_narrow_table
from guarded_lake.session import materialize

# Up to this rank, Spark applies a window group limit in each task before the shuffle.
_RANK_PUSHDOWN_LIMIT = 1000
_PRIOR_STRENGTH = 0.01
_NEWTON_STEPS = 100


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of untruncated, non-empty texts as `label`, `text` and a pseudorandom `draw`.

    `labels` has `doc_id` and `label`; rows where either is null are skipped. Each label contributes at most `max_docs`
    documents, up to and including the one that brings its total size to `max_bytes`.
    """
    num_buckets = math.ceil(max_docs / _RANK_PUSHDOWN_LIMIT)
    window = Window.partitionBy("label", pmod("draw", lit(num_buckets))).orderBy("draw")
    candidates = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .withColumn("draw", xxhash64("doc_id", "label"))
    )
    sampled = candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= max_docs // num_buckets
    )

    matched = join_narrow_table(
        docs.select("doc_id", "text"), NarrowTable.store(sampled), "doc_id"
    ).filter("text != ''")
    texts = materialize(
        matched.groupBy("label", "draw").agg(F.max("text").alias("text"))
    )
    size = octet_length("text")
    offsets = texts.select(
        "draw",
        (F.sum(size).over(Window.partitionBy("label").orderBy("draw")) - size).alias(
            "bytes"
        ),
    )
    return join_narrow_table(
        texts,
        NarrowTable.store(offsets.filter(col("bytes") < max_bytes)),
        "draw",
        "left_semi",
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from a raw score to the positive-class probability (Platt, 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
    ) -> Calibration:
        """Fit to weighted examples. A weak L2 penalty towards the defaults keeps the fit finite on separable data."""
        targets = is_positive.astype(float)
        features = np.column_stack([scores, np.ones(len(scores))])
        prior = np.array([cls.slope, cls.intercept])

        def loss(params: np.ndarray) -> float:
            logits = features @ params
            penalty = _PRIOR_STRENGTH * np.sum((params - prior) ** 2) / 2
            return weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

        params = prior
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(features @ params / 2)) / 2
            gradient = features.T @ (weights * (probs - targets)) + _PRIOR_STRENGTH * (
                params - prior
            )
            hessian = (
                features.T * (weights * probs * (1 - probs))
            ) @ features + _PRIOR_STRENGTH * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while loss(params - step) > loss(params):
                step /= 2
            params = params - step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*params.tolist())

    def probability(self, score: Column) -> Column:
        return (1 + tanh((score * self.slope + self.intercept) / 2)) / 2
