"""Cover trees over blocks of integer vectors, with dual-tree maximum inner product search.

Based on Beygelzimer, Kakade and Langford (2006), and Curtin and Ram, "Dual-tree Fast Exact Max-kernel Search" (2014).
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from foldwise.llm.batches import counts_to_offsets, concat_ranges

# A child's radius is at most its parent's radius divided by this factor.
_RADIUS_SHRINK_FACTOR = 1.3
_SIBLINGS_PER_STEP = 128
_CENTRES_PER_STEP = 256
# Bounds are widened by this fraction of the product of the norms, so rounding errors never prune a true result.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    Node `i` is centred on `points[centre[i]]`, covers its descendants within `radius[i]`, and has the child nodes
    `range(children[i], children[i + 1])`. Node 0 is the root, and leaves have radius 0.

    Duplicate vectors are stored as one point `p`, with ascending ids in `ids[id_bounds[p] : id_bounds[p + 1]]`.
    """

    points: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "CoverTree":
        points, point_indices, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        nodes = [np.arange(len(points))]
        radii = []
        n_children = []
        for members in nodes:
            partitions, radius = [], 0.0
            if len(members) > 1:
                centred = (points[members] - points[members[0]]).astype(np.float64)
                radius = np.linalg.norm(centred, axis=1).max()
                partitions = [
                    members[indices]
                    for indices in _partition_by_radius(
                        centred, radius / _RADIUS_SHRINK_FACTOR
                    )
                ]
            nodes.extend(partitions)
            radii.append(radius)
            n_children.append(len(partitions))
        centre = np.array([members[0] for members in nodes])
        sorted_ids = ids[np.lexsort((ids, point_indices.ravel()))]
        return cls(
            points,
            sorted_ids,
            counts_to_offsets(counts),
            centre,
            np.array(radii),
            1 + counts_to_offsets(n_children),
        )

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(-int(np.abs(self.points).max()) - 1)
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self) | {"points": self.points.astype(min_dtype)})
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(**arrays | {"points": arrays["points"].astype(np.int64)})

    def below(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self.children[nodes], self.children[nodes + 1] - self.children[nodes]
        )

    def ids_at(
        self, points: np.ndarray, limit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `limit` smallest ids per point, and for each id the index of its point in `points`."""
        counts = (self.id_bounds[points + 1] - self.id_bounds[points]).clip(0, limit)
        return self.ids[concat_ranges(self.id_bounds[points], counts)], np.repeat(
            np.arange(len(points)), counts
        )


def find_candidate_pairs(
    queries: CoverTree, data: CoverTree, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and data point indices that include each query's top `k` inner products, with ties.

    Sibling query nodes are traversed together with their remaining candidate data nodes, expanding the side with
    the larger radius. The data centres give a lower bound on the k-th best score of every query under a node.
    A node pair is pruned if its upper bound, computed from both centres and radii, is below that lower bound.
    """
    query_points = queries.points.astype(np.float64)
    data_points = data.points.astype(np.float64)
    query_norms = np.linalg.norm(query_points, axis=1)
    data_norms = np.linalg.norm(data_points, axis=1)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        siblings, frontier = stack.pop()
        query_centres = queries.centre[siblings]
        data_centres = data.centre[frontier]
        sibling_radii = queries.radius[siblings, None]
        sibling_norms = query_norms[query_centres, None]
        products = query_points[query_centres] @ data_points[data_centres].T
        slack = (
            sibling_radii + _ROUNDING_TOLERANCE * (sibling_norms + sibling_radii)
        ) * data_norms[data_centres]
        upper_bound = (
            products
            + slack
            + (sibling_norms + sibling_radii)
            * (1 + _ROUNDING_TOLERANCE)
            * data.radius[frontier]
        )
        kth_lower_bound = (
            np.partition(products - slack, -k, axis=1)[:, -k, None]
            if len(frontier) >= k
            else -np.inf
        )
        is_candidate = upper_bound >= kth_lower_bound
        keep_mask = is_candidate.any(axis=0)
        expand_mask = keep_mask & (data.radius[frontier] > sibling_radii.max())
        if expand_mask.any():
            stack.append(
                (
                    siblings,
                    np.concatenate(
                        [
                            frontier[keep_mask & ~expand_mask],
                            data.below(frontier[expand_mask]),
                        ]
                    ),
                )
            )
        elif sibling_radii.any():
            children = queries.below(siblings)
            for group in (
                children[queries.radius[children] == 0],
                children[queries.radius[children] > 0],
            ):
                for start in range(0, len(group), _SIBLINGS_PER_STEP):
                    stack.append(
                        (group[start : start + _SIBLINGS_PER_STEP], frontier[keep_mask])
                    )
        else:
            query_indices, data_indices = np.nonzero(is_candidate)
            yield query_centres[query_indices], data_centres[data_indices]


def _partition_by_radius(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Greedily partition points into groups within `radius` of a centre, which is the group's first point.

    Centres are more than `radius` apart.
    """
    squared_norms = (points**2).sum(axis=1)
    remaining = np.arange(len(points))
    while len(remaining):
        centres = remaining[:_CENTRES_PER_STEP]
        in_radius = (
            points[centres] @ points[remaining].T
            >= (squared_norms[centres, None] - radius**2 + squared_norms[remaining]) / 2
        )
        is_unassigned = np.ones(len(remaining), bool)
        for i in range(len(centres)):
            if is_unassigned[i]:
                members = np.flatnonzero(in_radius[i] & is_unassigned)
                is_unassigned[members] = False
                yield remaining[members]
        remaining = remaining[is_unassigned]
