"""An inverted-file (IVF) index that also stores a rotated copy of each vector, split into blocks of dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from guarded_lake.session import materialize

SAMPLE_ROWS = 32_768
BLOCK_WIDTH = 16

_ROWS_PER_BATCH = 1024
_MIN_SAMPLE_PER_LIST = 8
_KMEANS_ITERATIONS = 8
_VALIDATION_QUERIES = 256


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer with a random `rotation` matrix and unit-length `centroids`, one per inverted list."""

    rotation: np.ndarray
    centroids: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    @property
    def block_names(self) -> list[str]:
        return [f"block_{i}" for i in range(self.dimensions // BLOCK_WIDTH)]

    def nearest_lists(self, vectors: np.ndarray, num_lists: int) -> np.ndarray:
        scores = vectors @ self.centroids.T
        return (
            scores.argmax(axis=1)[:, None]
            if num_lists == 1
            else np.argsort(-scores, kind="stable")[:, :num_lists]
        )

    def encode(self, vectors: DataFrame, num_lists: int) -> DataFrame:
        """Add each vector's `norm`, its nearest `lists`, and one column per block of its rotated unit vector."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                    chunk = batch[start : start + _ROWS_PER_BATCH]
                    unit_vectors, norms = _normalise_vectors(
                        as_matrix(chunk["vector"], self.dimensions)
                    )
                    blocks = np.hsplit(
                        (unit_vectors @ self.rotation).astype(np.float32),
                        len(self.block_names),
                    )
                    list_ids = self.nearest_lists(unit_vectors, num_lists).astype(
                        np.int32
                    )
                    names = [*chunk.schema.names, "norm", "lists", *self.block_names]
                    yield pa.record_batch(
                        [
                            *chunk.columns,
                            norms,
                            *map(_to_list_array, [list_ids, *blocks]),
                        ],
                        names,
                    )

        input_fields = [f"{name} {dtype}" for name, dtype in vectors.dtypes]
        added_fields = [
            "norm double",
            "lists array<int>",
            *[f"{name} array<float>" for name in self.block_names],
        ]
        return vectors.mapInArrow(
            encode_batches, ", ".join(input_fields + added_fields)
        )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `rows` holds the encoded vectors, each in one list. `trial` is held out from centroid training."""

    quantizer: Quantizer
    rows: DataFrame
    trial: np.ndarray

    def probes_for(self, k: int, target_recall: float) -> int:
        """Estimate how many lists to probe to reach `target_recall` at `k`, using exact neighbours in the held-out set."""
        queries = self.trial[:_VALIDATION_QUERIES]
        k = min(k, len(self.trial) - 1)
        if k < 1:
            return len(self.quantizer.centroids)
        scores = queries @ self.trial.T
        np.fill_diagonal(scores, -np.inf)
        neighbours = np.argpartition(-scores, k - 1)[:, :k]
        neighbour_lists = np.stack(
            [
                self.quantizer.nearest_lists(self.trial[row], 1)[:, 0]
                for row in neighbours
            ]
        )
        list_ranks = np.argsort(
            self.quantizer.nearest_lists(queries, len(self.quantizer.centroids))
        )
        return (
            int(
                np.quantile(
                    np.take_along_axis(list_ranks, neighbour_lists, axis=1),
                    target_recall,
                    method="higher",
                )
            )
            + 1
        )


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero `embedding` without nulls.

    Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    valid_rows = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
    )
    valid_vectors = valid_rows.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    )
    (has_unique_ids,) = vectors.selectExpr(
        "count(vec_id) = count(DISTINCT vec_id)"
    ).first()
    return (
        valid_vectors
        if has_unique_ids
        else valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def build_index(
    vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> VectorIndex:
    """Index the vectors that pass `select_valid_vectors`. Shorter vectors are zero-padded, and other columns are ignored.

    At most `sample_rows` vectors are collected to the driver. Half are used to train roughly sqrt(n) centroids for
    n vectors. The other half are held out to estimate how many lists to probe.
    """
    valid_vectors = select_valid_vectors(vectors)
    num_vectors, max_dimensions = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    dimensions = math.ceil(max_dimensions / BLOCK_WIDTH) * BLOCK_WIDTH
    sample_key = pmod(xxhash64(lit(seed), "vec_id"), lit(max(num_vectors, 1)))
    sample_table = (
        valid_vectors.filter(sample_key < sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(sample_rows)
        .toArrow()
    )
    sample = as_matrix(sample_table["vector"].combine_chunks(), dimensions)
    # Deduplicate the sample: repeated vectors would seed identical centroids, leaving all but one of their lists empty.
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]

    training = _normalise_vectors(sample[0::2])[0]
    num_lists = max(
        1, min(math.isqrt(num_vectors), len(training) // _MIN_SAMPLE_PER_LIST)
    )
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )[0]
    quantizer = Quantizer(
        rotation,
        _fit_spherical_kmeans(training, num_lists) if len(training) else rotation[:1],
    )
    return VectorIndex(
        quantizer, materialize(quantizer.encode(valid_vectors, 1)), sample[1::2]
    )


def as_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, zero-padding or truncating each row to `width`."""
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :width]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1).clip(
        min=np.finfo(np.float32).smallest_subnormal
    )
    return vectors / norms[:, None], norms


def _fit_spherical_kmeans(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit spherical k-means, initialising the centroids from the first rows of the already shuffled input."""
    centroids = unit_vectors[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        for batch in np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / _ROWS_PER_BATCH)
        ):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = _normalise_vectors(sums)[0]
    return centroids
