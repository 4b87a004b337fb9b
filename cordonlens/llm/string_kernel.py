"""The gap-weighted subsequence kernel (Lodhi et al., 2002), and a support vector machine on its Nyström features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cordonlens.llm.batches import (
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    splitmix64,
)

_CHARS_PER_BATCH = 1 << 13
_FEATURE_BITS = 44


@dataclass(frozen=True)
class SubsequenceKernel:
    """A string kernel that compares words by shared subsequences of `length` characters, including word boundaries.

    A subsequence may skip up to `max_gap` characters, and each skip multiplies its weight by `decay`. Inserting a
    character into a word therefore preserves its subsequences, some with a lower weight. Consecutive repeated characters
    are collapsed. The kernel is normalised and raised to the power `degree`.
    """

    length: int = 3
    max_gap: int = 2
    decay: float = 0.5
    degree: int = 2

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse vectors in COO format: word indices, subsequence hashes and weights."""
        code_points = np.frombuffer(
            "".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32
        )
        word_idx = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
        is_run_start = run_start_mask(code_points) | run_start_mask(word_idx)
        code_points, word_idx = code_points[is_run_start], word_idx[is_run_start]
        position_hashes = [
            splitmix64(code_points + (position << 24))
            for position in range(self.length)
        ]
        keys, weights = [], []
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            starts = np.flatnonzero(word_idx[: -offsets[-1]] == word_idx[offsets[-1] :])
            hashes = sum(
                position_hashes[position][starts + offset]
                for position, offset in enumerate((0, *offsets))
            )
            keys.append(
                word_idx[starts] << _FEATURE_BITS
                | (hashes >> 64 - _FEATURE_BITS).view(np.int64)
            )
            weights.append(
                np.full(len(starts), self.decay ** (offsets[-1] + 1 - self.length))
            )
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        rows = unique_keys >> _FEATURE_BITS
        values = np.bincount(inverse, np.concatenate(weights))
        return (
            rows,
            unique_keys & ((1 << _FEATURE_BITS) - 1),
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )


class LandmarkIndex:
    """An inverted index from subsequences to a small set of landmark words, used to compute kernel similarities."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        rows, features, values = kernel.features(words)
        order = np.argsort(features, kind="stable")
        self._rows = rows[order]
        self._values = values[order]
        self._features, self._first, self._counts = np.unique(
            features[order], return_index=True, return_counts=True
        )

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in row chunks of bounded size."""
        for chunk in chunk_by_size(
            np.array([len(word) + 2 for word in words]), _CHARS_PER_BATCH
        ):
            rows, features, values = self.kernel.features(words[chunk])
            feature_idx = np.searchsorted(self._features, features)
            matches = np.flatnonzero(
                np.append(self._features, -1)[feature_idx] == features
            )
            counts = self._counts[feature_idx[matches]]
            postings = concat_ranges(self._first[feature_idx[matches]], counts)
            flat_idx = (
                np.repeat(rows[matches] * len(self.words), counts)
                + self._rows[postings]
            )
            products = np.repeat(values[matches], counts) * self._values[postings]
            dot_products = np.bincount(
                flat_idx, products, (chunk.stop - chunk.start) * len(self.words)
            )
            yield dot_products.reshape(
                chunk.stop - chunk.start, len(self.words)
            ) ** self.kernel.degree


@dataclass(frozen=True)
class KernelMachine:
    """A support vector machine whose decision function is a weighted sum of kernel similarities to its landmarks."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        landmarks: LandmarkIndex,
        words: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss in the landmarks' Nyström feature space using Newton's method."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(landmarks.similarities(landmarks.words)))
        )
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.ones((len(words), whitening.shape[1] + 1))
        offset = 0
        for block in landmarks.similarities(words):
            features[offset : offset + len(block), :-1] = block @ whitening
            offset += len(block)
        features *= labels[:, None]
        weights = _fit_squared_hinge(features, sample_weights)
        return cls(landmarks, whitening @ weights[:-1], float(weights[-1]))

    def margins(self, words: Sequence[str]) -> np.ndarray:
        blocks = [
            block @ self.coefficients for block in self.landmarks.similarities(words)
        ]
        return np.concatenate([np.zeros(0), *blocks]) + self.bias


def _fit_squared_hinge(
    signed_features: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(0, 1 - signed_features @ weights) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        violates_margin = signed_features @ weights < 1
        hessian = np.eye(len(weights))
        for rows in np.array_split(np.flatnonzero(violates_margin), 16):
            scaled = signed_features[rows] * np.sqrt(sample_weights[rows, None])
            hessian += scaled.T @ scaled
        step = (
            np.linalg.solve(
                hessian, (sample_weights * violates_margin) @ signed_features
            )
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(best_weights) >= loss(weights) * (1 - 1e-6):
            return weights
        weights = best_weights
