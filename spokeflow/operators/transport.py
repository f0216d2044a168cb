"""Moving goods from places with too many to places with too few, over the least distance."""

from __future__ import annotations

import numpy as np


def least_cost_moves(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How many units to move from each source to each sink at the least total cost.

    ``supply`` and ``demand`` are positive whole numbers with equal sums, ``cost`` the
    cost of one unit for each pair, none negative.  Units go one shortest path at a time; a path may
    take back earlier moves.  Prices of sources and sinks keep all remaining costs at or above
    zero and those of moves in use at zero, which proves the plan optimal at every step.
    """
    left, open_demand = supply.astype(np.int64).copy(), demand.astype(np.int64).copy()
    moved = np.zeros(cost.shape, np.int64)
    source_price, sink_price = np.zeros(len(left)), np.zeros(len(open_demand))
    for origin in range(len(left)):
        while left[origin]:
            reduced = np.maximum(cost[origin] - source_price[origin] - sink_price, 0)
            distance, before = reduced, np.full(len(open_demand), origin)
            source_distance, taken_from = {origin: 0.0}, {}
            done = np.zeros(len(open_demand), bool)
            while True:
                sink = int(np.where(done, np.inf, distance).argmin())
                if open_demand[sink]:
                    break
                done[sink] = True
                for source in np.flatnonzero(moved[:, sink]).tolist():
                    if source not in source_distance:
                        source_distance[source], taken_from[source] = distance[sink], sink
                        through = distance[sink] + np.maximum(cost[source] - source_price[source] - sink_price, 0)
                        shorter = ~done & (through < distance)
                        distance, before = np.where(shorter, through, distance), np.where(shorter, source, before)
            length = distance[sink]
            for source, d in source_distance.items():
                source_price[source] += length - d
            sink_price[done] -= length - distance[done]

            path, at = [], sink
            while True:
                source = int(before[at])
                path.append((source, at, 1))
                if source == origin:
                    break
                at = taken_from[source]
                path.append((source, at, -1))
            amount = min(left[origin], open_demand[sink], *(moved[s, t] for s, t, sign in path if sign < 0))
            for s, t, sign in path:
                moved[s, t] += sign * amount
            left[origin] -= amount
            open_demand[sink] -= amount
    return moved
