"""Logistic regression on hashed n-gram features, with probability calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Parallel arrays holding the row index and the 32-bit hash of each n-gram.
Grams = tuple[np.ndarray, np.ndarray]

# 2**32 divided by the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRowMatrix:
    """A row-major sparse matrix that supports left and right multiplication by a vector."""

    width: int
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        """The number of rows and columns."""
        return len(self.lengths), self.width

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self.columns)
        is_nonempty = self.lengths > 0
        products *= self.values
        sums = np.zeros(len(self.lengths))
        sums[is_nonempty] = np.add.reduceat(
            products, (np.cumsum(self.lengths) - self.lengths)[is_nonempty]
        )
        return sums

    def __rmatmul__(self, errors: np.ndarray) -> np.ndarray:
        products = np.repeat(errors, self.lengths)
        products *= self.values
        return np.bincount(self.columns, products, self.width)

    def __getitem__(self, chosen: np.ndarray) -> SparseRowMatrix:
        entry_mask = np.repeat(chosen, self.lengths)
        return SparseRowMatrix(
            self.width,
            self.lengths[chosen],
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    @classmethod
    def stacked(cls, matrices: Sequence[SparseRowMatrix]) -> SparseRowMatrix:
        """Stack one or more matrices vertically."""
        arrays = zip(
            *((matrix.lengths, matrix.columns, matrix.values) for matrix in matrices),
            strict=True,
        )
        return cls(matrices[0].width, *map(np.concatenate, arrays))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    weights: np.ndarray
    intercept: float

    def margins(self, features: SparseRowMatrix | np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return features @ self.weights + self.intercept

    def probabilities(self, features: SparseRowMatrix | np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.margins(features))


def character_ngrams(
    texts: Sequence[bytes], sizes: Sequence[int], field: int = 0
) -> Iterator[Grams]:
    """Yield hashed code point n-grams of each size. ``field`` seeds the hash, so each field hashes differently."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in decoded]
    )
    hashes = np.full(len(code_points), (field + 1) << 24, np.uint32)
    for size in range(1, max(sizes) + 1):
        last_chars = code_points[size - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * _GOLDEN_RATIO_32
        if size in sizes:
            in_same_row = rows[: len(last_chars)] == rows[size - 1 :]
            yield rows[: len(last_chars)][in_same_row], hashes[in_same_row]


def hashed_features(
    n_rows: int, ngrams: Iterable[Grams], hash_bits: int
) -> SparseRowMatrix:
    """Count n-grams in ``2**hash_bits`` columns.

    Each value is the square root of the column's relative frequency in its row, so non-empty rows have unit L2 norm.
    """
    key_dtype = np.uint32 if n_rows << hash_bits <= 2**32 else np.uint64
    keys = np.concatenate(
        [
            rows.astype(key_dtype) << hash_bits | hashes >> (32 - hash_bits)
            for rows, hashes in ngrams
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_offsets = np.append(
        keys.searchsorted(np.arange(n_rows, dtype=key_dtype) << hash_bits), len(keys)
    )
    lengths = np.diff(row_offsets)
    totals = np.diff(np.append(0, np.cumsum(counts))[row_offsets])
    values = np.sqrt(counts / np.repeat(totals, lengths), dtype=np.float32)
    return SparseRowMatrix(
        2**hash_bits, lengths, (keys & (2**hash_bits - 1)).astype(np.intp), values
    )


def fit_logistic(
    features: SparseRowMatrix | np.ndarray,
    targets: np.ndarray,
    penalty: float,
    steps: int = 25,
    fixed_intercept: float | None = None,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression with L-BFGS.

    The objective is the summed log-loss plus ``penalty`` / 2 times the sum of squared coefficients. For empty input,
    all coefficients are zero except a ``fixed_intercept``.
    """
    offset = fixed_intercept or 0.0
    fit_intercept = fixed_intercept is None

    def compute_loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ coefs[1:] + coefs[0] + offset
        errors = _sigmoid(margins) - targets
        loss = (np.logaddexp(0, margins) - targets * margins).sum() + penalty / 2 * (
            coefs @ coefs
        )
        return (
            loss,
            np.append(fit_intercept * errors.sum(), errors @ features)
            + penalty * coefs,
        )

    coefs = np.zeros(features.shape[1] + 1)
    loss, gradient = compute_loss_and_gradient(coefs)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step = -_apply_inverse_curvature(gradient, history)
        if -(step @ gradient) <= 1e-6 * loss:
            break
        while (trial := compute_loss_and_gradient(coefs + step))[0] > loss + 1e-4 * (
            step @ gradient
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        coefs, (loss, gradient) = coefs + step, trial
    return LogisticModel(coefs[1:].astype(np.float32), float(coefs[0] + offset))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit Platt scaling to map out-of-sample ``scores`` (rows by columns) to probabilities.

    Targets are smoothed away from 0 and 1 according to the class sizes, so the coefficients stay finite even when
    the classes are perfectly separable.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    return fit_logistic(scores, targets, penalty=0.001, steps=200)


def _apply_inverse_curvature(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the approximate inverse Hessian, using the two-loop recursion over past steps and gradient changes."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ gradient) / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    gradient = gradient * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        gradient = (
            gradient
            + (alphas.pop() - (gradient_delta @ gradient) / (step @ gradient_delta))
            * step
        )
    return gradient


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
