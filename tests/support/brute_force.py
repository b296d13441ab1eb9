"""Brute-force reference implementations of algorithms that can't be expressed in SQL."""

import numpy as np


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def page_rank(
    nodes: list[str], edges: list[tuple], damping: float = 0.85
) -> dict[str, float]:
    """Compute the PageRank fixed point by solving the linear system directly."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores))
