"""Rolling windows over one series in memory, in time that hardly depends on their width.

Spark's own window functions evaluate every frame anew and need its width when a plan is made. Here
a width is an argument: medians come from an index of order statistics that answers any frame, and
deviations from blocks of 1, 2, 4, ... values that are joined. NaN stands for a missing value.
"""

from __future__ import annotations

import numpy as np

from tidemark.operators.windows import check_window, min_count


class OrderStatistics:
    """The ``k``-th smallest of any stretch of some numbers (a wavelet matrix over their ranks)."""

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, kind="stable")
        rank = np.empty(len(values), np.int64)
        rank[order] = np.arange(len(values))
        self.ordered = values[order]
        # Per bit of the ranks, highest first: how many entries before each place have a zero there, and
        # the sum of their values.
        self.zeros: list[tuple[int, np.ndarray, np.ndarray]] = []
        for bit in reversed(range(max(0, len(values) - 1).bit_length())):
            one = (rank >> bit & 1).astype(bool)
            sums = np.append(0.0, np.cumsum(np.where(one, 0.0, self.ordered[rank])))
            self.zeros.append((bit, np.append(0, np.cumsum(~one)), sums))
            rank = np.concatenate([rank[~one], rank[one]])

    def smallest(self, k: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k``-th smallest (from 0) of each stretch from ``start`` to before ``end``, and the sum of those below."""
        rank, below = np.zeros(k.shape, np.int64), np.zeros(k.shape)
        for bit, zeros, sums in self.zeros:
            first, last = zeros[start], zeros[end]
            upper = k >= last - first
            rank |= upper.astype(np.int64) << bit
            below += np.where(upper, sums[end] - sums[start], 0.0)
            k = np.where(upper, k - (last - first), k)
            start = np.where(upper, zeros[-1] + start - first, first)
            end = np.where(upper, zeros[-1] + end - last, last)
        return self.ordered[rank], below


def rolling_medians(values: np.ndarray, window: int) -> np.ndarray:
    """Centred medians, NaN where the frame holds too few values: the rule of ``windows.rolling_median``."""
    check_window(window)
    present = ~np.isnan(values)
    before = np.append(0, np.cumsum(present))
    t = np.arange(len(values))
    start = before[np.maximum(t - window // 2, 0)]
    end = before[np.minimum(t + (window - 1) // 2 + 1, len(values))]
    out = np.full(len(values), np.nan)
    enough = np.flatnonzero(end - start >= min_count(window))
    if len(enough):
        start, end = start[enough], end[enough]
        held = OrderStatistics(values[present])
        middle = [held.smallest((end - start - odd) // 2, start, end)[0] for odd in (1, 0)]
        out[enough] = 0.5 * middle[0] + 0.5 * middle[1]
    return out


def _joined(a: tuple, b: tuple) -> tuple:
    """Count, mean and sum of squared distances from it, of two stretches taken together."""
    n = a[0] + b[0]
    apart = b[1] - a[1]
    share = b[0] / np.maximum(n, 1)
    mean = np.where(a[0] == 0, b[1], a[1] + apart * share)
    return n, mean, a[2] + b[2] + np.where(a[0] * b[0] > 0, apart * apart * a[0] * share, 0)


def _back(block: tuple, steps: int) -> tuple:
    """Each stretch as it was ``steps`` places earlier; nothing before the start."""
    gone = min(steps, len(block[0]))
    return tuple(np.append(np.zeros(gone), part[: len(part) - gone]) for part in block)


def rolling_deviations(values: np.ndarray, window: int) -> np.ndarray:
    """Trailing sample deviations, NaN where the frame holds too few values."""
    present = ~np.isnan(values)
    block = present.astype(float), np.where(present, values, 0), np.zeros(len(values))
    total = _back(block, len(values))
    size, covered, rest = 1, 0, window
    while rest:
        if rest & 1:
            total = _joined(total, _back(block, covered))
            covered += size
        block = _joined(block, _back(block, size))
        size, rest = 2 * size, rest >> 1
    enough = total[0] >= min_count(window)
    return np.where(enough, np.sqrt(total[2] / np.maximum(total[0] - 1, 1)), np.nan)


def filled(values: np.ndarray) -> np.ndarray:
    """Missing values replaced by the nearest later one, or else by the nearest earlier one."""
    known = np.flatnonzero(~np.isnan(values))
    if not len(known):
        return values
    return values[known[np.minimum(np.searchsorted(known, np.arange(len(values))), len(known) - 1)]]


def score(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Residuals from the rolling median and their z-scores, by the rules of ``windows.score_z``."""
    residual = values - filled(rolling_medians(values, window))
    scale = filled(rolling_deviations(residual, window))
    known = residual[~np.isnan(residual)]
    overall = np.std(known, ddof=1) if len(known) > 1 else np.nan
    return residual, residual / np.where(scale == 0, overall or 1.0, scale)
