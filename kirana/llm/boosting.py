"""Small gradient-boosted trees with monotonic constraints, in numpy.

Made for a bounded training sample with a few columns. Trees are grown on
binned values and kept as flat node arrays, so a block of rows is scored one
tree level at a time without a Python loop over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees' nodes one after another; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                below = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    direction: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    least_rows: int = 20,
    shrink: float = 1.0,
) -> Trees:
    """Fit the chance of label 1 by logistic loss.

    ``direction`` has one entry per column: 1 where the chance may only rise
    with the value, -1 where it may only fall, 0 where it is free. A constrained
    split must order its two sides, and their middle bounds everything below.
    """
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T] if len(rows) else []
    binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)]
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots, score = [], np.full(len(rows), start)

    def grow(member: np.ndarray, gradient, weight, low: float, high: float, levels: int) -> int:
        me = len(nodes)
        g, h = gradient[member].sum(), weight[member].sum()
        nodes.append([0, 0.0, me, me, rate * float(np.clip(g / (h + shrink), low, high))])
        best = (1e-6, None)
        for f, cut in enumerate(cuts if levels and len(member) >= 2 * least_rows else []):
            sums = [np.cumsum(np.bincount(binned[f][member], w, len(cut) + 1))[:-1] for w in (gradient[member], weight[member], None)]
            gl, hl, nl = sums
            a, b = np.clip(gl / (hl + shrink), low, high), np.clip((g - gl) / (h - hl + shrink), low, high)
            gain = gl**2 / (hl + shrink) + (g - gl) ** 2 / (h - hl + shrink) - g**2 / (h + shrink)
            gain[(nl < least_rows) | (len(member) - nl < least_rows) | ((b - a) * direction[f] < 0)] = -1
            if len(gain) and gain.max() > best[0]:
                i = int(gain.argmax())
                best = (float(gain[i]), (f, i, float(a[i]), float(b[i])))
        if best[1]:
            f, i, a, b = best[1]
            middle, below = (a + b) / 2, binned[f][member] <= i
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}[int(direction[f])]
            children = [grow(member[side], gradient, weight, *bound, levels - 1) for side, bound in zip((below, ~below), bounds)]
            nodes[me][:4] = [f, cuts[f][i], *children]
        return me

    def flat() -> Trees:
        columns = list(zip(*nodes)) if nodes else [[]] * 5
        kinds = (np.int64, np.float64, np.int64, np.int64, np.float64)
        return Trees(np.array(roots, np.int64), *(np.array(c, k) for c, k in zip(columns, kinds)), start, depth)

    for _ in range(trees if len(set(labels.tolist())) == 2 else 0):
        chance = 1 / (1 + np.exp(-score))
        first = len(nodes)
        roots.append(grow(np.arange(len(rows)), labels - chance, chance * (1 - chance), -np.inf, np.inf, depth))
        tree = flat()
        tree.roots, tree.start = np.array([first]), 0.0
        raised = tree.probability(rows)
        score += np.log(raised / (1 - raised))
    return flat()
