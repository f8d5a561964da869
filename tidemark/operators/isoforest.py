"""Isolation forest (Liu, Ting and Zhou, 2008) for one series, grown with NumPy.

All trees grow together, one level at a time: each tree draws ``psi = min(256, n)`` rows without
replacement; a node splits on a random feature that is not constant in it, at a uniform point of
that feature's range, until it holds one row or reaches depth ``ceil(log2 psi)``. A point's path
length is its leaf depth plus ``c(leaf size)``; the anomaly score is ``2 ** (-mean path / c(psi))``.
A point is flagged when its score is strictly above the ``1 - contamination`` quantile (linear
interpolation), so at most ``ceil(contamination * n)`` points are flagged.

Random draws come from a generator seeded with ``seed`` alone, so a series gets the same forest
whatever partition or executor scores it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

EULER_GAMMA = 0.5772156649015329
# Small series scored together, and points sent down the trees together, are capped at this many
# (series x tree x row) cells per batch.
BATCH_CELLS = 2_000_000
# Scoring series together pays up to so many rows each.
TOGETHER_ROWS = 60
# Series of up to so many rows are scored by a table of ranks, which has the square of that many cells.
TABLE_ROWS = 2_000
# Path lengths are summed up in units of this fraction.
PATH_UNITS = 2**40


def average_path_length(k: np.ndarray) -> np.ndarray:
    """``c(k)``: the mean path length of an unsuccessful search in a binary tree of ``k`` nodes."""
    k = np.asarray(k, dtype=np.float64)
    out = np.zeros_like(k)
    two = k == 2
    big = k > 2
    out[two] = 1.0
    kb = k[big]
    out[big] = 2.0 * (np.log(kb - 1.0) + EULER_GAMMA) - 2.0 * (kb - 1.0) / kb
    return out


def _pick(which: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """Element-wise ``columns[which]`` (columns broadcast against ``which``)."""
    out = np.broadcast_to(columns[0], which.shape)
    for f in range(1, len(columns)):
        out = np.where(which == f, columns[f], out)
    return out


def _least_places(numbers: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` least numbers of each row."""
    least = np.flatnonzero(numbers <= np.partition(numbers, k - 1, axis=1)[:, k - 1 : k])
    if len(least) > len(numbers) * k:  # equal numbers
        return np.argpartition(numbers, k - 1, axis=1)[:, :k]
    return least.reshape(len(numbers), k) - np.arange(len(numbers))[:, None] * numbers.shape[1]


# A set of draws takes about 1.6 MB, and most series of a table have one of few lengths.
@lru_cache(maxsize=64)
def _draws(n: int, psi: int, n_feat: int, n_trees: int, seed: int):
    """All random numbers of a forest, which depend on the sizes alone: the sampled rows of each tree (None: all),
    and for each level and node a number for each feature and one for the split point."""
    rng = np.random.default_rng(seed)
    sample = None if psi == n else _least_places(rng.random((n_trees, n)), psi)
    widths = [n_trees << depth for depth in range(int(np.ceil(np.log2(psi))))]
    return sample, [(rng.random((n_feat, width)), rng.random(width)) for width in widths]


def _levels(distinct: list[np.ndarray], ranks: list[np.ndarray], n_trees: int, max_samples: int, seed: int):
    """Grow all trees on rows given by their ranks in each feature and tell of each level in turn.

    ``distinct`` has the sorted values of each feature and ``ranks`` the rows' places among them.
    Yields the nodes that hold rows (node j of tree i is ``i * 2 ** depth + j``), how many each
    holds, the places of those that split, and for these the feature, the threshold and the first
    rank above it. The next level's nodes are the left children of all splits, then the right ones.

    Two rows need no split: whether and where one parts them, both are one step deeper on average.
    """
    n = len(ranks[0])
    sample, draws = _draws(n, min(max_samples, n), len(ranks), n_trees, seed)
    # A row is one number, with its rank in the first feature in the highest bits. The rows of a node lie
    # side by side in order, so the first and last have the node's range in that feature.
    bits = max(1, max(len(values) for values in distinct).bit_length())
    if bits * len(ranks) > 63:
        raise ValueError("too many features for a series of this length")
    number = np.int32 if bits * len(ranks) < 32 else np.int64
    shifts = [bits * f for f in reversed(range(len(ranks)))]
    field = (1 << bits) - 1
    rows = sum(r.astype(number) << s for r, s in zip(ranks, shifts))
    held = np.sort(np.broadcast_to(rows, (n_trees, n)) if sample is None else rows[sample], axis=1).ravel()
    node, counts = np.arange(n_trees), np.full(n_trees, len(held) // n_trees)
    none = [np.zeros(0, np.int64)] * 4
    for depth, (keys, u) in enumerate(draws, 1):
        end = np.cumsum(counts)
        can_split = (counts > 2) & (held[end - counts] != held[end - 1])
        places = np.flatnonzero(can_split)
        if not len(places):
            yield node, counts, *none
            return
        if len(places) < len(node):
            held = held[np.flatnonzero(np.repeat(can_split, counts))]
        split, sizes = node[places], counts[places]
        end = np.cumsum(sizes)
        start = end - sizes
        ranked = [held >> s & field for s in shifts[1:]]
        lo = [held[start] >> shifts[0], *(np.minimum.reduceat(r, start) for r in ranked)]
        hi = [held[end - 1] >> shifts[0], *(np.maximum.reduceat(r, start) for r in ranked)]
        # Random non-constant feature: rank features by a random key, constant ones last.
        chosen = np.argmin([keys[f][split] + 2.0 * (hi[f] == lo[f]) for f in range(len(ranks))], axis=0)
        cut, above = np.zeros(len(split)), np.zeros(len(split), dtype=number)
        mask, least = np.zeros(len(split), dtype=number), np.zeros(len(split), dtype=number)
        for f, s in enumerate(shifts):
            at = np.flatnonzero(chosen == f)
            f_lo, f_hi = distinct[f][lo[f][at]], distinct[f][hi[f][at]]
            cut[at] = f_lo + u[split[at]] * (f_hi - f_lo)
            # The highest value always goes right, even if rounding takes the cut up to it.
            above[at] = np.minimum(np.searchsorted(distinct[f], cut[at], side="right"), hi[f][at])
            mask[at], least[at] = field << s, above[at] << s
        yield node, counts, places, chosen, cut, above
        right = held & np.repeat(mask, sizes) >= np.repeat(least, sizes)
        to_right = np.flatnonzero(right)
        n_right = np.diff(np.searchsorted(to_right, np.append(0, end)))
        node, counts = np.concatenate([2 * split, 2 * split + 1]), np.concatenate([sizes - n_right, n_right])
        if depth < len(draws):
            held = held[np.concatenate([np.flatnonzero(~right), to_right])]
    yield node, counts, *none


def _path_sums(levels: Iterable[tuple], ranks: list[np.ndarray], n_trees: int) -> np.ndarray:
    """The path lengths of the rows with these ranks of two features, summed over all trees.

    A node is a box of ranks. Each box that is split makes the path of all rows in it longer by
    one, and a leaf by what its size adds. All boxes are summed up in one table, where each row finds
    its sum. Sums are of whole numbers, hence exact in any order: equal paths give equal sums.
    """
    width = ranks[1].max() + 2
    table = np.zeros((ranks[0].max() + 2, width), dtype=np.int64)
    box = [np.full(n_trees, end) for end in (0, len(table) - 1, 0, width - 1)]
    for _, counts, places, chosen, _, above in levels:
        adds = np.rint(average_path_length(np.arange(counts.max() + 1)) * PATH_UNITS).astype(np.int64)[counts]
        adds[places] = PATH_UNITS
        some = np.flatnonzero(adds)
        left, right, low, high = (end[some] for end in box)
        for x, y, sign in ((left, low, 1), (right, high, 1), (left, high, -1), (right, low, -1)):
            np.add.at(table.reshape(-1), x * width + y, sign * adds[some])
        box = [np.tile(end[places], 2) for end in box]
        for f in (0, 1):
            at = np.flatnonzero(chosen == f)
            box[2 * f + 1][at] = box[2 * f][len(places) + at] = above[at]
    for before, row in zip(table, table[1:]):
        row += before
    # Each row's sum runs from the start of its line in the table up to its place there.
    line = ranks[0] * width
    order = np.lexsort(ranks[::-1])
    ends = np.stack([line, line + ranks[1] + 1], axis=1)[order]
    sums = np.empty(len(order))
    sums[order] = np.add.reduceat(table.reshape(-1), ends.ravel())[::2]
    return sums / PATH_UNITS


def isolation_scores(
    x: np.ndarray, n_trees: int = 200, max_samples: int = 256, seed: int = 42, points: np.ndarray | None = None
) -> np.ndarray:
    """Anomaly scores in (0, 1] of ``points`` (by default ``x``; shape ``(n, features)``), trained on ``x``."""
    x = np.asarray(x, dtype=np.float64)
    n, n_feat = x.shape
    if n < 2:
        return np.ones(n if points is None else len(points))
    psi = min(max_samples, n)
    usual = average_path_length(np.array([psi]))[0]
    distinct, ranks = zip(*(np.unique(x[:, f], return_inverse=True) for f in range(n_feat)))
    levels = _levels(distinct, ranks, n_trees, max_samples, seed)
    if points is None and n_feat == 2 and n <= TABLE_ROWS:
        return 2.0 ** (-_path_sums(levels, ranks, n_trees) / n_trees / usual)

    # Node arrays are flat: node j of tree i is entry i * n_nodes + j. Without a leaf there, its path is negative.
    depth_limit = int(np.ceil(np.log2(psi)))
    n_nodes = 2 ** (depth_limit + 1) - 1
    feature = np.zeros(n_trees * n_nodes, dtype=np.int64)
    threshold = np.zeros(n_trees * n_nodes)
    leaf_path = np.full(n_trees * n_nodes, -1.0)
    for depth, (node, counts, places, chosen, cut, _) in enumerate(levels):
        ids = (node >> depth) * n_nodes + (1 << depth) - 1 + (node & ((1 << depth) - 1))
        leaf_path[ids] = depth + average_path_length(counts)
        feature[ids[places]], threshold[ids[places]], leaf_path[ids[places]] = chosen, cut, -1.0
    tree_base = (np.arange(n_trees) * n_nodes)[:, None]

    def scores(x: np.ndarray) -> np.ndarray:
        """Send some rows down every tree, one level at a time."""
        cols_x = [x[:, f][None, :] for f in range(n_feat)]
        cur = np.zeros((n_trees, len(x)), dtype=np.int64)
        for _ in range(depth_limit):
            idx = tree_base + cur
            right = _pick(np.take(feature, idx), cols_x) > np.take(threshold, idx)
            cur = np.where(np.take(leaf_path, idx) < 0, 2 * cur + 1 + right, cur)
        return 2.0 ** (-np.take(leaf_path, tree_base + cur).mean(axis=0) / usual)

    rows = x if points is None else np.asarray(points, dtype=np.float64)
    step = BATCH_CELLS // n_trees
    return np.concatenate([scores(rows[i : i + step]) for i in range(0, len(rows), step)] or [np.zeros(0)])


def isolation_flags(
    x: np.ndarray,
    contamination: float = 0.03,
    n_trees: int = 200,
    max_samples: int = 256,
    seed: int = 42,
) -> np.ndarray:
    """Flag rows whose score is strictly above the ``1 - contamination`` quantile of the scores."""
    x = np.asarray(x, dtype=np.float64)
    if len(x) < 2:
        return np.zeros(len(x), dtype=bool)
    scores = isolation_scores(x, n_trees, max_samples, seed)
    cut = np.quantile(scores, 1.0 - contamination)
    return scores > cut


def isolation_votes(
    sample: np.ndarray, points: np.ndarray, contamination: float = 0.03, n_trees: int = 200, seed: int = 42
) -> np.ndarray:
    """Flags of ``points`` by a forest and a score limit that both come from ``sample``.

    With a whole series as the sample, its points get the flags of :func:`isolation_flags`.
    """
    if len(sample) < 2:
        return np.zeros(len(points), dtype=bool)
    cut = np.quantile(isolation_scores(sample, n_trees, seed=seed, points=sample), 1.0 - contamination)
    return isolation_scores(sample, n_trees, seed=seed, points=points) > cut


def isolation_scores_many(
    xs: list[np.ndarray], n_trees: int = 200, max_samples: int = 256, seed: int = 42
) -> list[np.ndarray]:
    """:func:`isolation_scores` for many small series at once, with equal results but for rounding.

    Every series must have between 2 and ``max_samples`` rows, so that each of its trees holds the
    whole series. Trees of all series grow together (indexed by series and tree); each series
    draws from its own generator, seeded with ``seed``, in the order the single-series version
    draws, so batching never changes a score.
    """
    n_series = len(xs)
    if n_series == 0:
        return []
    sizes = np.array([len(x) for x in xs])
    if sizes.min() < 2 or sizes.max() > max_samples:
        raise ValueError("every series needs between 2 and max_samples rows")
    n_feat = xs[0].shape[1]
    width_max = int(sizes.max())
    limits = np.ceil(np.log2(sizes)).astype(int)  # depth limit per series
    top = int(limits.max())
    n_nodes = 2 ** (top + 1) - 1
    rngs = [np.random.default_rng(seed) for _ in range(n_series)]
    n_groups = n_series * n_trees  # (series, tree) pairs

    data = np.zeros((n_series, width_max, n_feat))
    valid = np.zeros((n_series, width_max), dtype=bool)
    for s, x in enumerate(xs):
        data[s, : len(x)] = x
        valid[s, : len(x)] = True
    feats = [np.repeat(data[:, None, :, f], n_trees, axis=1).reshape(n_groups, width_max) for f in range(n_feat)]
    row_ok = np.repeat(valid[:, None, :], n_trees, axis=1).reshape(n_groups, width_max)

    threshold_leaf_size = np.zeros(n_groups * n_nodes, dtype=np.int64)
    group_base = (np.arange(n_groups) * n_nodes)[:, None]
    node = np.zeros((n_groups, width_max), dtype=np.int64)
    active = row_ok.copy()
    group_row = np.broadcast_to(np.arange(n_groups)[:, None], (n_groups, width_max))
    growing = np.ones(n_series, dtype=bool)  # series that may still draw

    for depth in range(top + 1):
        first = 2**depth - 1
        width = 2**depth
        slot = group_row * width + (node - first)
        flat = slot[active]
        counts = np.bincount(flat, minlength=n_groups * width)
        lo = np.full((n_feat, n_groups * width), np.inf)
        hi = np.full((n_feat, n_groups * width), -np.inf)
        for f in range(n_feat):
            vals = feats[f][active]
            np.minimum.at(lo[f], flat, vals)
            np.maximum.at(hi[f], flat, vals)
        varying = hi > lo
        occupied = counts > 0
        deep_enough = np.repeat(depth >= limits, n_trees * width)
        can_split = occupied & (counts > 1) & varying.any(axis=0) & ~deep_enough
        ids = (group_base + first + np.arange(width)[None, :]).ravel()
        threshold_leaf_size[ids] = np.where(occupied & ~can_split, counts, 0)
        per_series = can_split.reshape(n_series, n_trees * width).any(axis=1)
        growing &= per_series
        if not growing.any():
            break
        keys = np.full((n_feat, n_series, n_trees * width), 2.0)
        u = np.zeros((n_series, n_trees * width))
        for s in np.flatnonzero(growing):
            keys[:, s, :] = rngs[s].random((n_feat, n_trees * width))
            u[s] = rngs[s].random(n_trees * width)
        keys = keys.reshape(n_feat, n_groups * width) + np.where(varying, 0.0, 2.0)
        u = u.reshape(n_groups * width)
        chosen = np.argmin(keys, axis=0)
        cols = np.arange(n_groups * width)
        f_lo = lo[chosen, cols]
        f_hi = hi[chosen, cols]
        with np.errstate(invalid="ignore"):
            cut = np.where(can_split, f_lo + u * (f_hi - f_lo), 0.0)
        safe_slot = np.where(active, slot, 0)
        split_here = active & np.take(can_split, safe_slot)
        f_row = np.take(chosen, safe_slot)
        v_row = _pick(f_row, feats)
        go_right = v_row > np.take(cut, safe_slot)
        node = np.where(split_here, 2 * node + 1 + go_right, node)
        active = split_here

    depth_of = np.floor(np.log2(node + 1.0))
    path = depth_of + average_path_length(np.take(threshold_leaf_size, group_base + node))
    path = path.reshape(n_series, n_trees, width_max).mean(axis=1)
    out = []
    for s in range(n_series):
        c = average_path_length(np.array([sizes[s]]))[0]
        out.append(2.0 ** (-path[s, : sizes[s]] / c))
    return out


def isolation_flags_many(
    xs: list[np.ndarray],
    contamination: float = 0.03,
    n_trees: int = 200,
    max_samples: int = 256,
    seed: int = 42,
) -> list[np.ndarray]:
    """:func:`isolation_flags` for many series: small ones scored together, others one by one.

    The others go in order of length, as equally long ones share their random numbers.
    """
    out: list[np.ndarray | None] = [None] * len(xs)
    by_length = sorted(range(len(xs)), key=lambda i: len(xs[i]))
    small = [i for i in by_length if 2 <= len(xs[i]) <= min(TOGETHER_ROWS, max_samples)]
    # Batches of similar length (padding stays under a third) and bounded size.
    batch: list[int] = []
    for i in small + [None]:
        if batch and (
            i is None
            or len(xs[i]) > 1.33 * len(xs[batch[0]]) + 1
            or (len(batch) + 1) * n_trees * len(xs[i]) > BATCH_CELLS
        ):
            scores = isolation_scores_many([xs[j] for j in batch], n_trees, max_samples, seed)
            for j, sc in zip(batch, scores):
                out[j] = sc > np.quantile(sc, 1.0 - contamination)
            batch = []
        if i is not None:
            batch.append(i)
    for i in by_length:
        if out[i] is None:
            out[i] = isolation_flags(xs[i], contamination, n_trees, max_samples, seed)
    return out
