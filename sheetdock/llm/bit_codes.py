"""One-bit quantization of randomly rotated vectors, with error bounds (RaBitQ; Gao and Long, 2024).

Each vector is decomposed into its nearest centroid and a residual. The normalized residual is
randomly rotated into ``n_bits`` dimensions, and only the sign bits are stored. The inner product of
a query with those signs, times the correction factor ``scale``, is an unbiased estimate of its
inner product with the residual, and ``error`` is the spread of that estimate. The query component
parallel to the centroid is handled exactly, so compact clusters give tight bounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetdock.llm.arrays import texts_to_bytes

CODE_SCHEMA = (
    "cell int, bits binary, radius double, along double, scale double, error double"
)
_REFINEMENT_ITERATIONS = 6


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a float64 matrix, truncating or zero-padding rows to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=-1)
    return vectors / np.where(norms > 0, norms, 1)[..., None], norms


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(vectors, range(1024, len(vectors), 1024))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer.

    ``centres`` holds one centroid per cell; ``rotation`` has orthonormal rows of length ``n_bits``.
    """

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, min_bits: int, seed: int
    ) -> Quantizer:
        """Fit centroids with k-means. Codes have at least ``min_bits`` bits at any dimension."""
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        centroids = rng.permutation(np.unique(sample, axis=0))[:n_cells]
        for _ in range(_REFINEMENT_ITERATIONS):
            cells = _find_nearest_centroids(sample, centroids)
            sums = np.zeros_like(centroids)
            np.add.at(sums, cells, sample)
            sizes = np.bincount(cells, minlength=len(centroids))
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        n_bits = 64 * math.ceil(max(width, min_bits) / 64)
        return cls(centroids, np.linalg.qr(rng.standard_normal((n_bits, width))).Q.T)

    @property
    def width(self) -> int:
        return self.rotation.shape[0]

    @property
    def n_bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> dict:
        """Quantize the vectors and return the columns of ``CODE_SCHEMA``."""
        cells = _find_nearest_centroids(vectors, self.centres)
        residuals = vectors - self.centres[cells]
        unit_residuals, radii = normalize_vectors(residuals)
        rotated = unit_residuals @ self.rotation
        # Cosine similarity between each rotated residual and its code.
        cosines = np.where(
            radii > 0, np.abs(rotated).sum(axis=1) / math.sqrt(self.n_bits), 1
        )
        return {
            "cell": cells.astype(np.int32),
            "bits": pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
            "radius": radii,
            "along": (residuals * normalize_vectors(self.centres)[0][cells]).sum(
                axis=1
            ),
            "scale": radii / cosines / math.sqrt(self.n_bits),
            "error": radii
            / cosines
            * np.sqrt(np.maximum(1 - cosines**2, 0) / (self.n_bits - 1)),
        }

    def code_factors(self, codes: pa.RecordBatch) -> np.ndarray:
        """Return each code's scaled signs, ``along`` and ``error``; see :meth:`query_factors`."""
        bits = np.unpackbits(texts_to_bytes(codes["bits"])[0]).reshape(-1, self.n_bits)
        scaled_signs = (2.0 * bits - 1) * codes["scale"].to_numpy()[:, None]
        return np.column_stack([scaled_signs, codes["along"], codes["error"]])

    def query_factors(
        self, queries: np.ndarray, cell: int, confidence: float
    ) -> np.ndarray:
        """Return the query-side factors of an upper bound on the query-residual inner product.

        The bound is the dot product of a row with :meth:`code_factors`. Its last term is
        ``confidence`` times the estimate's spread, and the other terms sum to the estimate. The
        bound is guaranteed to hold when ``confidence >= sqrt(n_bits)``.
        """
        unit_centroid, _ = normalize_vectors(self.centres[cell])
        parallel = queries @ unit_centroid
        orthogonal = queries - np.outer(parallel, unit_centroid)
        margins = min(confidence, math.sqrt(self.n_bits)) * np.linalg.norm(
            orthogonal, axis=1
        )
        rotated = orthogonal.astype(np.float32) @ self.rotation.astype(np.float32)
        return np.hstack(
            [rotated, parallel[:, None], margins[:, None]], dtype=np.float32
        )
