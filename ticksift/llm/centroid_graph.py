"""An in-memory graph over centroids, searched for the ones nearest to many points at once.

Every centroid is linked with its nearest ones, and they with it. A search starts at a
few centroids spread over all and walks along the links of the nearest ones found, so
its work hardly depends on how many centroids there are.
"""

from __future__ import annotations

import numpy as np

# Links that each centroid makes; those made to it come on top, up to as many again.
LINKS = 24

# A search starts at STARTS times the square root of the number of centroids, so that it
# reaches groups far from all others, and follows STEP centroids at a time.
STARTS, STEP = 8, 8


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    far = (points ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T
    return np.maximum(far, 0)


class CentroidGraph:
    """Built once and sent to every task; a search never changes it."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, size = centroids, len(centroids)
        self.power = (centroids ** 2).sum(axis=1)
        self.starts = np.unique(np.linspace(0, size - 1, min(int(STARTS * np.sqrt(size)) + 1, size)).astype(np.int64))
        links = min(LINKS, size - 1)
        to = np.zeros((size, links), np.int64)
        for at in range(0, size, 1024):
            far = squared_distances(centroids[at:at + 1024], centroids)
            far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
            to[at:at + 1024] = np.argpartition(far, links - 1, axis=1)[:, :links] if links else 0
        # Links back, the first ones of each centroid; its own number fills what is left.
        source, target = np.repeat(np.arange(size), links), to.ravel()
        order = np.argsort(target, kind="stable")
        place = np.arange(len(order)) - np.searchsorted(target[order], target[order])
        back = np.repeat(np.arange(size)[:, None], links, axis=1)
        fits = place < links
        back[target[order][fits], place[fits]] = source[order][fits]
        self.links = np.concatenate([to, back], axis=1)

    def _measure(self, points: np.ndarray, which: np.ndarray) -> np.ndarray:
        far = (points ** 2).sum(axis=1)[:, None] + self.power[which] - 2 * np.einsum("pd,pcd->pc", points, self.centroids[which])
        return np.maximum(far, 0)

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the ``count`` nearest centroids found for each point, nearest first, and their squared distances."""
        size, rows = len(self.centroids), np.arange(len(points))[:, None]
        keep = min(size, max(count + count // 2, 32))
        if 2 * keep >= size:  # so many are wanted that nearly all would be visited
            far = squared_distances(points, self.centroids)
            found = np.argsort(far, axis=1, kind="stable")[:, :count]
            return found, np.take_along_axis(far, found, axis=1)
        seen = np.zeros((len(points), size), bool)
        seen[:, self.starts] = True
        found = np.repeat(self.starts[None], len(points), axis=0)
        far, followed = squared_distances(points, self.centroids[self.starts]), np.zeros(found.shape, bool)
        while True:
            step = min(STEP, found.shape[1])
            next_ = np.argpartition(np.where(followed, np.inf, far), step - 1, axis=1)[:, :step]
            fresh = ~np.take_along_axis(followed, next_, axis=1)
            if not fresh.any():
                break
            np.put_along_axis(followed, next_, True, axis=1)
            more = np.sort(self.links[np.take_along_axis(found, next_, axis=1)].reshape(len(points), -1), axis=1)
            new = ~seen[rows, more]
            new[:, 1:] &= more[:, 1:] != more[:, :-1]
            seen[rows, more] = True
            # Only as many columns as the point with the most new centroids needs.
            order = np.argsort(~new, axis=1, kind="stable")[:, :max(1, int(new.sum(axis=1).max()))]
            more, new = np.take_along_axis(more, order, axis=1), np.take_along_axis(new, order, axis=1)
            found = np.concatenate([found, more], axis=1)
            far = np.concatenate([far, np.where(new, self._measure(points, more), np.inf)], axis=1)
            followed = np.concatenate([followed, ~new], axis=1)
            if found.shape[1] > keep:
                best = np.argpartition(far, keep - 1, axis=1)[:, :keep]
                found, far, followed = (np.take_along_axis(x, best, axis=1) for x in (found, far, followed))
        order = np.argsort(far, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(found, order, axis=1), np.take_along_axis(far, order, axis=1)
