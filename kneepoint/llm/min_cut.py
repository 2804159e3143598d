"""Binary labelling of a small graph using a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest nodes labelled true.

    A positive terminal capacity is an edge from the source to the node, cut if the node is labelled
    false. A negative one is an edge to the sink, cut if the node is labelled true. An edge
    ``(u, v, capacity)`` is cut if its endpoints have different labels.

    Flow is pushed along shortest augmenting paths, one start node at a time. Once a node has no
    path to the sink, every node reachable from it is on the source side and is skipped in later
    searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        parents, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                return node, parents
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in parents
                    and not is_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        return None, parents

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            end, parents = find_augmenting_path(start)
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                break
            path = [(parents[end], end)]
            while (node := path[-1][0]) != start:
                path.append((parents[node], node))
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side
