"""A compact, mergeable quantile sketch that gives lower and upper bounds for the value at any rank."""

import math
import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

Window = tuple[float, float]

_COARSE_POINTS = 128


class RankSketch(NamedTuple):
    """A sorted subset of the input values, with the number of inputs that round up and round down to each.

    Rounding preserves order, so the true value at a rank lies between the rounded-down and rounded-up ones.
    """

    values: np.ndarray
    rounded_up: np.ndarray
    rounded_down: np.ndarray

    @classmethod
    def of(cls, finite_values: np.ndarray) -> "RankSketch":
        values, counts = np.unique(finite_values, return_counts=True)
        return cls(values, counts, counts)

    @classmethod
    def merged(cls, buffers: Iterable[bytes]) -> "RankSketch":
        values, up_counts, down_counts = cls.unpacked(b"".join(buffers))
        distinct, inverse_indices = np.unique(values, return_inverse=True)
        return cls(
            distinct,
            np.bincount(inverse_indices, up_counts),
            np.bincount(inverse_indices, down_counts),
        )

    @classmethod
    def merged_near(cls, buffers: Sequence[bytes], ranks: np.ndarray) -> "RankSketch":
        """Merge into a compact sketch with the same minimum, maximum and bounds at ``ranks`` as ``merged``."""
        sketches = [cls.unpacked(buffer) for buffer in buffers]
        coarse = cls.merged(
            sketch.thinned([(-math.inf, math.inf)], _COARSE_POINTS).packed()
            for sketch in sketches
        )
        windows = sorted(set(zip(*coarse.enclose(ranks), strict=True)))
        return cls.merged(
            sketch.thinned(windows, sys.maxsize).packed() for sketch in sketches
        )

    @classmethod
    def unpacked(cls, buffer: bytes) -> "RankSketch":
        return cls(*np.frombuffer(buffer).reshape(-1, 3).T)

    def packed(self) -> bytes:
        return np.column_stack(self).tobytes()

    def thinned(
        self,
        windows: Sequence[Window],
        points: int,
        focus_probabilities: Sequence[float] = (),
    ) -> "RankSketch":
        """Compress to the minimum, maximum, window boundary values and about ``points`` values per window.

        No value is rounded across a boundary, or past more than ``1 / points`` of its window's values.
        All values within six standard errors of the quantiles at ``focus_probabilities`` are retained.
        """
        n_values = len(self.values)
        if not n_values:
            return self
        keep_indices = [[0, n_values - 1]]
        cum_counts = self.rounded_up.cumsum()
        for probability in focus_probabilities:
            start, end = cum_counts.searchsorted(
                probability * cum_counts[-1]
                + np.array([-3, 3]) * np.sqrt(cum_counts[-1])
            )
            keep_indices.append(np.arange(start, end + 1))
        for low, high in windows:
            start = self.values.searchsorted(low, "right")
            end = self.values.searchsorted(high, "left")
            keep_indices.append([start - 1, start, end - 1, end])
            if end - start <= points:
                keep_indices.append(np.arange(start, end))
                continue
            for counts in (self.rounded_up, self.rounded_down):
                window_cumsum = counts[start:end].cumsum()
                keep_indices.append(
                    start
                    + window_cumsum.searchsorted(
                        np.linspace(0, window_cumsum[-1], points + 1)
                    )
                )
        keep_indices = np.flatnonzero(
            np.bincount(np.concatenate(keep_indices).clip(0, n_values - 1))
        )
        up_counts = np.add.reduceat(
            self.rounded_up, np.append(0, keep_indices[:-1] + 1)
        )
        return RankSketch(
            self.values[keep_indices],
            up_counts,
            np.add.reduceat(self.rounded_down, keep_indices),
        )

    def enclose(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds for the value at each 0-based rank."""
        low, high = (
            counts.cumsum().searchsorted(ranks, "right")
            for counts in (self.rounded_down, self.rounded_up)
        )
        return self.values[low], self.values[high]
