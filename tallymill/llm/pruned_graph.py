"""Build and search a flat proximity graph over the unit vectors of one shard.

The graph is built by greedy search and robust pruning (Subramanya et al., "DiskANN", NeurIPS 2019).
It is stored as a matrix with one row of neighbours per point, padded with -1. Distances are squared.
All queries in a search advance in lockstep and record their results in a query-by-point distance
matrix, which is infinite wherever a query has not visited a point.
"""

import numpy as np

# An edge is pruned if an already selected neighbour is this many times closer to its endpoint.
ALPHA = 1.2

# Range search also expands points outside the search radius, up to this multiple of it.
RANGE_REACH = 1.5

_MAX_BATCH_VALUES = 1 << 21


def paired_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the dot product of `left[rows[i]]` and `right[columns[i]]` for each `i`."""
    result = np.empty(len(rows), left.dtype)
    batch_size = _MAX_BATCH_VALUES // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = np.einsum(
            "ij,ij->i", left.take(rows[batch], 0), right.take(columns[batch], 0)
        )
    return result


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point that minimises the sum of squared distances to the others."""
    return int(np.argmax(points @ points.mean(axis=0)))


def greedy_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search from the medoid until each query has expanded its `beam_width` nearest visited points.

    Returns the query-by-point distance matrix and a mask of the points each query expanded.
    """
    medoid = find_medoid(points)
    active = np.arange(len(queries))
    # The extra column is a sentinel for the padding index -1, so padding counts as visited.
    distances = np.full((len(queries), len(points) + 1), np.inf, np.float32)
    distances[:, medoid], distances[:, -1] = (
        2 - 2 * queries @ points[medoid],
        np.finfo(np.float32).max,
    )
    expanded = np.zeros(distances.shape, bool)
    expanded[:, -1] = True
    beam = np.full((len(queries), beam_width), -1)
    current = np.full(len(queries), medoid)
    beam[:, 0] = medoid
    while len(active):
        expanded[active, current] = True
        neighbours = graph[current]
        is_unvisited = np.isinf(distances[active[:, None], neighbours])
        rows = active[np.nonzero(is_unvisited)[0]]
        columns = neighbours[is_unvisited]
        distances[rows, columns] = 2 - 2 * paired_dot_products(
            queries, rows, points, columns
        )

        beam = np.concatenate([beam, np.where(is_unvisited, neighbours, -1)], axis=1)
        beam = np.take_along_axis(
            beam, np.argsort(distances[active[:, None], beam], kind="stable"), 1
        )
        is_unexpanded = ~expanded[active[:, None], beam[:, :beam_width]]
        still_active = is_unexpanded.any(axis=1)
        current = beam[still_active, is_unexpanded.argmax(axis=1)[still_active]]
        active = active[still_active]
        beam = beam[still_active, :beam_width]
    return distances[:, :-1], expanded[:, :-1]


def robust_prune(
    points: np.ndarray, is_candidate: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select up to `max_degree` neighbours per point in diverse directions, nearest first.

    A first pass with an alpha of 1 preserves the long-range edges that lead out of dense clusters.
    """
    rows, columns = np.nonzero(is_candidate & ~np.eye(len(points), dtype=bool))
    distances = 2 - 2 * paired_dot_products(points, rows, points, columns)
    order = np.lexsort((distances, rows))
    rows, columns, distances = rows[order], columns[order], distances[order]

    graph = np.full((len(points), max_degree), -1)
    degrees = np.zeros(len(points), int)
    # Distance from each candidate to the nearest neighbour already selected for its point.
    min_distances = np.full(len(rows), np.inf, np.float32)
    for alpha_squared in (1, ALPHA**2):
        while len(
            eligible := np.flatnonzero(alpha_squared * min_distances > distances)
        ):
            selected = eligible[np.diff(rows[eligible], prepend=-1) > 0]
            graph[rows[selected], degrees[rows[selected]]] = columns[selected]
            degrees[rows[selected]] += 1
            affected = np.flatnonzero(np.isin(rows, rows[selected], kind="table"))
            new_neighbours = graph[rows[affected], degrees[rows[affected]] - 1]
            new_distances = 2 - 2 * paired_dot_products(
                points, new_neighbours, points, columns[affected]
            )
            min_distances[affected], min_distances[selected] = (
                np.minimum(min_distances[affected], new_distances),
                -np.inf,
            )
            keep_mask = (ALPHA**2 * min_distances > distances) & (
                degrees[rows] < max_degree
            )
            rows, columns, distances, min_distances = (
                x[keep_mask] for x in (rows, columns, distances, min_distances)
            )
    return graph


def graph_to_adjacency(graph: np.ndarray) -> np.ndarray:
    """Convert padded neighbour lists to a boolean adjacency matrix."""
    adjacency = np.zeros((len(graph), len(graph) + 1), bool)
    np.put_along_axis(adjacency, graph, True, axis=1)
    return adjacency[:, :-1]


def adjacency_to_graph(adjacency: np.ndarray) -> np.ndarray:
    """Convert an adjacency matrix to padded neighbour lists; the inverse of `graph_to_adjacency`."""
    columns = np.argsort(~adjacency, kind="stable")[
        :, : adjacency.sum(axis=1).max(initial=1)
    ]
    return np.where(np.take_along_axis(adjacency, columns, 1), columns, -1)


def build_graph(points: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Build a proximity graph by searching a random graph for every point.

    The points expanded by each search are pruned, then reverse edges are added and the graph is
    pruned again.
    """
    n_points = len(points)
    random_graph = np.random.default_rng(n_points).integers(
        n_points, size=(n_points, max_degree)
    )
    # A cycle through all points guarantees that they are reachable in the initial search.
    random_graph[:, 0] = np.roll(np.arange(n_points), 1)
    _, expanded = greedy_search(
        points, adjacency_to_graph(graph_to_adjacency(random_graph)), points, beam_width
    )
    adjacency = graph_to_adjacency(robust_prune(points, expanded, max_degree))
    return robust_prune(points, adjacency | adjacency.T, max_degree)


def range_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seed_mask: np.ndarray,
    max_distance: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and point indices of the pairs found within `max_distance`.

    A greedy search finds starting points near each query, and `seed_mask` marks additional
    candidates. The search then expands breadth-first along all edges of every point within
    `RANGE_REACH` times the radius, until the frontier is empty.
    """
    distances, _ = greedy_search(
        points, adjacency_to_graph(adjacency), queries, beam_width
    )
    undirected = (adjacency | adjacency.T).astype(np.float32)
    expanded = np.zeros(distances.shape, bool)
    is_candidate = seed_mask
    while True:
        rows, columns = np.nonzero(is_candidate & np.isinf(distances))
        distances[rows, columns] = 2 - 2 * paired_dot_products(
            queries, rows, points, columns
        )
        frontier = (distances <= RANGE_REACH**2 * max_distance) & ~expanded
        if not frontier.any():
            return np.nonzero(distances <= max_distance)
        expanded |= frontier
        is_candidate = np.zeros(distances.shape, bool)
        is_active = frontier.any(axis=1)
        is_candidate[is_active] = (
            frontier[is_active].astype(np.float32) @ undirected > 0
        )
