"""Int8 quantization of unit vectors, with cosine similarity bounds that account for quantization error."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from decoytrail.llm.batches import bytes_to_arrow, flatten_to_bytes

MAX_CODE = 127

# Safety margin added to every bound. It far exceeds the float32 rounding error of a few operations on values near 1.
ROUNDING_TOLERANCE = 1e-5

QUANTIZED_SCHEMA = "codes BINARY, scale FLOAT, error FLOAT"


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to float64 rows, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Quantized(NamedTuple):
    """Quantized vectors. Row ``i`` dequantizes to ``codes[i] * scales[i]``, with an L2 error of ``errors[i]``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantized":
        """Quantize unit vectors with a per-vector scale and record the quantization error."""
        scales = (np.abs(unit_vectors).max(axis=1) / MAX_CODE).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    @classmethod
    def from_columns(cls, batch: pa.RecordBatch) -> "Quantized":
        """Deserialize a record batch built from the output of ``columns``."""
        codes = (
            flatten_to_bytes(batch["codes"])[0]
            .view(np.int8)
            .reshape(batch.num_rows, -1)
        )
        return cls(codes, batch["scale"].to_numpy(), batch["error"].to_numpy())

    def columns(self) -> dict[str, pa.Array | np.ndarray]:
        """Serialize to the columns of ``QUANTIZED_SCHEMA``."""
        offsets = np.arange(len(self.codes) + 1) * self.codes.shape[1]
        codes = bytes_to_arrow(self.codes.ravel(), offsets).cast(pa.binary())
        return {"codes": codes, "scale": self.scales, "error": self.errors}

    def cosine_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return upper bounds on the true cosine similarity between each row in ``left`` and each row in ``right``.

        For quantized vectors ``p`` and ``q`` at distances ``e`` and ``f`` from the unit vectors ``u`` and ``v``,
        ``u.v = p.q + (u - p).v + p.(v - q)``, which by Cauchy-Schwarz is at most ``p.q + e + (1 + e) * f``.
        """
        # NumPy multiplies float matrices much faster than integer ones. The chosen dtype represents every sum exactly.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
        )
        bounds = (
            self.codes[left].astype(exact_dtype)
            @ self.codes[right].astype(exact_dtype).T
        )
        bounds *= np.outer(self.scales[left], self.scales[right])
        bounds += np.outer(1 + self.errors[left], 1 + self.errors[right])
        bounds -= 1 - ROUNDING_TOLERANCE
        return bounds
