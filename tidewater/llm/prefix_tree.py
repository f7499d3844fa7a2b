"""Similar sets found by walking a prefix tree.

Sets are written as sequences in one global order, the most frequent elements first, so that
similar sets share the beginning of their paths. All probes walk down together: the overlap with a
shared path is counted once, and a probe leaves a subtree as soon as the elements still to come
cannot make it similar to any set below.
"""

from __future__ import annotations

import numpy as np

MOST_CELLS = 32_000_000


class Groups:
    """Sets known to be connected, each group under its smallest number."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, one: int, others: np.ndarray) -> None:
        labels = np.unique(np.append(self.of[others], self.of[one]))
        if len(labels) > 1:
            self.of[np.isin(self.of, labels[1:])] = labels[0]


def connect(sets: list[np.ndarray], sizes: np.ndarray, tree: np.ndarray, probes: np.ndarray, percent: int) -> np.ndarray:
    """Group sets that links connect: ``100 * intersection >= percent * union`` between a set of
    ``tree`` and one of ``probes`` (numbers of sets).

    ``sets`` are ascending arrays of elements; ``sizes`` count elements that are left out of them
    because no other set has them. Returns for each set the smallest number in its group.
    """
    groups = Groups(len(sets))
    words = np.unique(np.concatenate([sets[i] for i in tree]))
    paths = [np.searchsorted(words, sets[i]) for i in tree]
    order = sorted(range(len(tree)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, tree = [paths[i] for i in order], tree[order]
    step = max(1, MOST_CELLS // max(len(words), 1))
    for start in range(0, len(probes), step):
        _walk(paths, tree, sets, sizes, probes[start:start + step], words, percent, groups)
    return groups.of


def _walk(paths, tree, sets, sizes, probes, words, percent, groups) -> None:
    has = np.zeros((len(probes), len(words)), bool)
    for row, i in zip(has, probes, strict=True):
        at = np.searchsorted(words, sets[i])
        inside = at < len(words)
        row[at[inside][words[at[inside]] == sets[i][inside]]] = True
    most, own = has.sum(axis=1), sizes[probes]
    lengths, totals = np.array([len(p) for p in paths]), sizes[tree]
    able = np.arange(len(probes))
    stack = [(0, len(paths), 0, able, np.zeros(len(probes), np.int64))]
    while stack:
        low, high, depth, able, overlap = stack.pop()
        first, last = paths[low], paths[high - 1]
        short = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:short] != last[depth:short])
        end = depth + int(differ[0]) if len(differ) else short
        if end > depth:
            overlap = overlap + has[np.ix_(able, first[depth:end])].sum(axis=1)
        to_come = np.minimum(lengths[low:high].max() - end, most[able] - overlap)
        stays = (100 + percent) * (overlap + to_come) >= percent * (own[able] + totals[low:high].min())
        able, overlap = able[stays], overlap[stays]
        if not len(able):
            continue
        while low < high and lengths[low] == end:
            linked = able[(100 + percent) * overlap >= percent * (own[able] + totals[low])]
            if len(linked):
                groups.join(int(tree[low]), probes[linked])
            low += 1
        if low < high:
            following = np.array([paths[i][end] for i in range(low, high)])
            cuts = [low, *(np.flatnonzero(np.diff(following)) + low + 1).tolist(), high]
            stack += [(a, b, end, able, overlap) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
