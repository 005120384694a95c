"""The nearest sites of one cell to a batch of query points."""

from collections.abc import Iterator

import numpy as np

from traitmill.kernels.arrays import group_indices
from traitmill.kernels.splits import LEAF, TreeNodes, build_partition_tree

_SITES_PER_BLOCK = 384
# The candidates of a batch of queries are held together, and a chunk meets a block at once.
_BATCH_QUERIES, _CHUNK_QUERIES = 8192, 1024
# Near copies leave many pairs in doubt; beyond this many, all but each query's nearest are let go.
_HELD_PAIRS = 2**17
# Bounds are widened by this relative amount, so floating-point error cannot hide a neighbour.
DISTANCE_TOLERANCE = 1e-11
# More than the relative error that one term adds to a single-precision squared distance.
_FLOAT32_REL_ERROR = 5e-7
# Keeps that error above what single precision loses to underflow.
_FLOAT32_ABS_ERROR = 1e-30


def find_nearest_neighbours(
    queries: np.ndarray,
    query_ids: np.ndarray,
    radii: np.ndarray,
    sites: np.ndarray,
    site_ids: np.ndarray,
    k: int,
    reach: float = 1.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's nearest sites within its radius: at most `k`, by distance and then id.

    A site with the query's own id is left out. Blocks of sites beyond `reach` times the radius are
    not searched, so 1 is exact. Returns list offsets by query, the site ids and the distances.
    """
    tree = build_partition_tree(sites, _SITES_PER_BLOCK)
    blocks = group_indices(tree.leaf_of(sites))

    def nearest(query: np.ndarray, site: np.ndarray) -> tuple[np.ndarray, ...]:
        distance = np.sqrt(
            sum((x[query] - y[site]) ** 2 for x, y in zip(queries.T, sites.T))
        )
        kept = np.flatnonzero(
            (distance <= radii[query]) & (query_ids[query] != site_ids[site])
        )
        kept = kept[np.lexsort((site_ids[site[kept]], distance[kept], query[kept]))]
        kept = kept[
            np.arange(len(kept)) - np.searchsorted(query[kept], query[kept]) < k
        ]
        return query[kept], site[kept], distance[kept]

    def search(batch: np.ndarray) -> tuple[np.ndarray, ...]:
        best = batch[:0], batch[:0], np.empty(0)
        for query, site in _iter_candidate_pairs(
            tree, blocks, queries[batch], radii[batch], sites, k, reach
        ):
            best = nearest(np.append(best[0], batch[query]), np.append(best[1], site))
        return best

    # Queries that lie together visit the same blocks.
    by_leaf = np.argsort(tree.leaf_of(queries), kind="stable")
    batches = np.split(by_leaf, range(_BATCH_QUERIES, len(queries), _BATCH_QUERIES))
    ids = np.empty((len(queries), k), site_ids.dtype)
    distances = np.empty((len(queries), k))
    is_found = np.zeros((len(queries), k), bool)
    with np.errstate(over="ignore", invalid="ignore"):
        for query, site, distance in map(search, batches):
            ranked = query, np.arange(len(query)) - np.searchsorted(query, query)
            ids[ranked], distances[ranked], is_found[ranked] = (
                site_ids[site],
                distance,
                True,
            )
    offsets = np.append(0, is_found.sum(axis=1).cumsum())
    if is_found.all():
        return offsets, ids.ravel(), distances.ravel()
    return offsets, ids[is_found], distances[is_found]


def _iter_candidate_pairs(
    tree: TreeNodes,
    blocks: dict[int, np.ndarray],
    queries: np.ndarray,
    radii: np.ndarray,
    sites: np.ndarray,
    k: int,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of query and site that screening leaves in doubt, in portions of bounded size."""

    def in_doubt() -> tuple[np.ndarray, np.ndarray]:
        query, site, least = map(np.concatenate, zip(*held))
        is_open = ~(least > bounds[query])
        return query[is_open], site[is_open]

    bounds, held, n_held = radii**2 * (1 + DISTANCE_TOLERANCE), [], 0
    for leaf, visitors in _iter_leaf_queries(tree, queries, bounds, reach):
        for query, site, least in _screen_block(
            queries, bounds, visitors, sites[blocks[leaf]], k
        ):
            held.append((query, blocks[leaf][site], least))
            n_held += len(query)
            if n_held >= _HELD_PAIRS:
                yield in_doubt()
                held, n_held = [], 0
    if held:
        yield in_doubt()


def _iter_leaf_queries(
    tree: TreeNodes, queries: np.ndarray, bounds: np.ndarray, reach: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves and the queries to search them for: first each query's own leaf, then those in reach.

    The caller lowers `bounds`, the squared radii, between visits, which prunes the later ones.
    """
    home = tree.leaf_of(queries)
    yield from group_indices(home).items()
    low, high = tree.boxes(queries.shape[1])
    pending = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
    while pending:
        node, members, gap = pending.pop()
        near = ~(gap > bounds[members] * reach**2)
        members = members[near]
        gap = gap[near]
        axis = tree.feature[node]
        if axis == LEAF and len(members):
            yield node, members[home[members] != node]
        elif len(members):
            x = queries[members, axis]
            gap -= (x - np.clip(x, low[node, axis], high[node, axis])) ** 2
            for child in (tree.left[node], tree.right[node]):
                along = (x - np.clip(x, low[child, axis], high[child, axis])) ** 2
                pending.append((child, members, gap + along))


def _screen_block(
    queries: np.ndarray,
    bounds: np.ndarray,
    visitors: np.ndarray,
    sites: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lower the visitors' bounds by a block of sites, using single-precision matrix products.

    Yields the query, the site and the least possible squared distance of each pair still in doubt.
    """
    origin, sites = sites[0], sites - sites[0]
    unit = np.abs(sites).max() or 1.0
    site_norms = np.einsum("ij,ij->i", sites / unit, sites / unit)
    factors = np.column_stack([-2 * sites / unit, site_norms]).astype(np.float32)
    for start in range(0, len(visitors), _CHUNK_QUERIES):
        chunk = visitors[start : start + _CHUNK_QUERIES]
        points = np.ones((len(chunk), factors.shape[1]), np.float32)
        points[:, :-1] = (queries.take(chunk, axis=0) - origin) / unit
        norms = np.einsum("ij,ij->i", points[:, :-1], points[:, :-1])
        errors = (
            _FLOAT32_REL_ERROR
            * (len(origin) + 3)
            * (norms + site_norms.max() + _FLOAT32_ABS_ERROR)
        )
        product = factors @ points.T

        limits = bounds[chunk] / unit / unit
        hopeful = np.flatnonzero(~(product.min(axis=0) + norms - errors > limits))
        chunk = chunk[hopeful]
        errors = errors[hopeful]
        limits = limits[hopeful]
        least = points[hopeful] @ factors.T + (norms[hopeful] - errors)[:, None]
        if len(sites) > k:
            # One of the nearest k + 1 may be the query itself.
            enough = (np.partition(least, k)[:, k] + 2 * errors).astype(float)
            limits = np.fmin(limits, enough)
            bounds[chunk] = np.fmin(bounds[chunk], enough * unit * unit)
        pairs = np.flatnonzero(~(least > limits.astype(np.float32)[:, None]))
        query, site = np.divmod(pairs, len(sites))
        yield chunk[query], site, least.take(pairs).astype(float) * unit * unit
