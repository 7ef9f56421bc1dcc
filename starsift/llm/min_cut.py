"""Find the minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the total score of true nodes minus the total weight of cut edges.

    A positive score is the node's capacity from the source; a negative one is its capacity to the sink.
    Flow is pushed along shortest augmenting paths until none remain, and nodes still reachable from the source
    are labelled true. Ties are broken in favour of the labelling with the fewest true nodes.
    """
    excess = list(scores)
    residual: list[dict[int, int]] = [{} for _ in scores]
    for left, right, weight in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + weight
        )

    # A node that cannot reach the sink never regains a path to it, so later searches skip it.
    labels = [False] * len(scores)
    for start in range(len(scores)):
        while excess[start] > 0 and not labels[start]:
            parents, end = _find_augmenting_path(start, excess, residual, labels)
            if end is None:
                for node in parents:
                    labels[node] = True
                break
            path = []
            node = end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return labels


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict[int, int]], excluded: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual sink capacity. Return the parent map and the node or None."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not excluded[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
