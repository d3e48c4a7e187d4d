"""Minimum-cost flow from sources to capacity-limited sinks, using successive shortest paths."""

import numpy as np

_INFINITE_COST = 1 << 60


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the flow from each source to each sink, given non-negative integer unit ``costs[source, sink]``.

    Zero-cost edges are filled first, which is optimal for the amount sent. Each augmentation then follows
    the cheapest path to a sink with spare capacity, which may cancel earlier flow and preserves optimality.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"A capacity of {capacities.sum()} cannot hold {supplies.sum()}."
        )
    flow = np.zeros(costs.shape, np.int64)
    remaining_supply = supplies.copy()
    remaining_capacity = capacities.copy()

    def augment(path: list[tuple[int, int]]) -> None:
        """Push flow along a path of alternating forward and reverse edges."""
        source, sink = path[-1][0], path[0][1]
        bottleneck = min(
            remaining_supply[source],
            remaining_capacity[sink],
            *(flow[edge] for edge in path[1::2]),
        )
        for step, edge in enumerate(path):
            flow[edge] += -bottleneck if step % 2 else bottleneck
        remaining_supply[source] -= bottleneck
        remaining_capacity[sink] -= bottleneck

    for zero_cost_edge in zip(*np.nonzero(costs == 0)):
        augment([zero_cost_edge])
    while remaining_supply.any():
        augment(
            _find_augmenting_path(
                costs, flow > 0, remaining_supply > 0, remaining_capacity > 0
            )
        )
    return flow


def _find_augmenting_path(
    costs: np.ndarray,
    has_flow: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> list[tuple[int, int]]:
    """Return the cheapest path's edges from sink to source. Uses Bellman-Ford, as reverse edges have negative cost."""
    source_dist = np.where(has_supply, 0, _INFINITE_COST)
    sink_dist = np.full(costs.shape[1], _INFINITE_COST)
    prev_sink = np.full(len(source_dist), -1)
    prev_source = np.full(len(sink_dist), -1)
    while True:
        forward_dist = source_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < sink_dist
        sink_dist[improved], prev_source[improved] = forward_dist[:, improved].min(
            axis=0
        ), forward_dist[:, improved].argmin(axis=0)
        reverse_dist = np.where(has_flow, sink_dist - costs, _INFINITE_COST)
        improved = reverse_dist.min(axis=1) < source_dist
        if not improved.any():
            break
        source_dist[improved], prev_sink[improved] = reverse_dist[improved].min(
            axis=1
        ), reverse_dist[improved].argmin(axis=1)

    sink = np.where(has_capacity, sink_dist, _INFINITE_COST).argmin()
    path = []
    while sink >= 0:
        source = prev_source[sink]
        path += [(source, sink), (source, prev_sink[source])]
        sink = prev_sink[source]
    return path[:-1]
