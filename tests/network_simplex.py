"""Exact min-cost flow solver for small areas, used by tests to find the minimum distance of a rebalancing plan.

A dense cost matrix would be quadratic in the number of cells. Instead, the cells are connected by a sparse Manhattan
network that contains a shortest path between every pair, and the network simplex method finds the optimal flow on it.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence

Cell = tuple[int, int]
Move = tuple[int, int, int, int, int]


def optimal_moves(surplus: Mapping[Cell, int]) -> list[Move]:
    """Return moves (from_x, from_y, to_x, to_y, amount) of minimum total distance. Surpluses must sum to zero."""
    if not any(surplus.values()):
        return []
    tree = _FlowTree(surplus)
    tree.optimise()
    return list(tree.moves())


def _build_manhattan_edges(cells: Sequence[Cell]) -> list[tuple[Cell, Cell]]:
    """Project cells onto the median column, recurse on both sides, then connect row and column neighbours."""
    nodes, stack = set(cells), [sorted(cells)]
    while stack:
        group = stack.pop()
        if len(group) > 1:
            median_x = group[len(group) // 2][0]
            nodes.update((median_x, y) for _, y in group)
            stack += [cell for cell in group if cell[0] < median_x], [
                cell for cell in group if cell[0] > median_x
            ]
    return [
        (u, v)
        for axis in (0, 1)
        for u, v in itertools.pairwise(
            sorted(nodes, key=lambda node: (node[axis], node))
        )
        if u[axis] == v[axis]
    ]


class _FlowTree:
    """A spanning tree of the network's edges (``streets``), which defines a feasible flow that balances the surpluses.

    ``flow`` is the flow from each node to its parent, negative if inbound. ``height`` is the node potential, which
    decreases along the flow by each edge's length. The flow is optimal once no edge is shorter than the potential
    difference between its endpoints.
    """

    def __init__(self, surplus: Mapping[Cell, int]):
        edges = _build_manhattan_edges(list(surplus))
        self.cells = sorted({cell for edge in edges for cell in edge})
        node_by_cell = {cell: node for node, cell in enumerate(self.cells)}
        self.streets = [
            (node_by_cell[a], node_by_cell[b], abs(a[0] - b[0]) + abs(a[1] - b[1]))
            for a, b in edges
        ]
        self.surplus = [surplus.get(cell, 0) for cell in self.cells]
        self.root = node_by_cell[max(surplus, key=lambda cell: abs(surplus[cell]))]

        neighbours = [[] for _ in self.cells]
        for u, v, length in self.streets:
            neighbours[u].append((v, length))
            neighbours[v].append((u, length))
        self.parent = [None] * len(self.cells)
        self.children = [set() for _ in self.cells]
        bfs_order = [(self.root, 0)]
        for node, _ in bfs_order:
            for child, length in neighbours[node]:
                if child != self.root and self.parent[child] is None:
                    self.parent[child] = node
                    self.children[node].add(child)
                    bfs_order.append((child, length))

        self.flow, self.height = list(self.surplus), [0] * len(self.cells)
        for node, _ in reversed(bfs_order[1:]):
            self.flow[self.parent[node]] += self.flow[node]
        for node, length in bfs_order[1:]:
            self.height[node] = self.height[self.parent[node]] + (
                length if self.flow[node] >= 0 else -length
            )

    def optimise(self) -> None:
        improved = True
        while improved:
            improved = False
            for u, v, length in self.streets:
                potential_diff = self.height[u] - self.height[v]
                if abs(potential_diff) > length:
                    self._take_shortcut(
                        *((u, v) if potential_diff > 0 else (v, u)),
                        abs(potential_diff) - length,
                    )
                    improved = True

    def moves(self) -> Iterator[Move]:
        """Decompose the flow into moves by matching supply with demand bottom-up through the tree."""
        supply = [
            [[cell, amount]] if amount > 0 else []
            for cell, amount in zip(self.cells, self.surplus)
        ]
        demand = [
            [[cell, -amount]] if amount < 0 else []
            for cell, amount in zip(self.cells, self.surplus)
        ]
        for node in reversed(self._subtree(self.root)):
            while supply[node] and demand[node]:
                (source, available), (target, required) = (
                    supply[node][-1],
                    demand[node][-1],
                )
                yield *source, *target, min(available, required)
                for unmatched in (supply[node], demand[node]):
                    unmatched[-1][1] -= min(available, required)
                    if unmatched[-1][1] == 0:
                        unmatched.pop()
            if node != self.root:
                for unmatched in (supply, demand):
                    unmatched[self.parent[node]] += unmatched[node]
                    unmatched[node] = []

    def _take_shortcut(self, source: int, target: int, unit_saving: int) -> None:
        """Pivot: push flow along the edge from ``source`` to ``target`` until a tree edge in the cycle has no flow."""
        flow, parent = self.flow, self.parent
        source_path = self._path_to_root(source)
        target_path = self._path_to_root(target)
        while source_path and target_path and source_path[-1] == target_path[-1]:
            del source_path[-1], target_path[-1]

        # Anti-cycling rule: if several edges reach zero flow together, the last one along the cycle leaves the tree.
        candidates = [node for node in reversed(target_path) if flow[node] < 0] + [
            n for n in source_path if flow[n] >= 0
        ]
        leaving_node = min(candidates, key=lambda node: abs(flow[node]))
        amount = abs(flow[leaving_node])
        on_source_path = flow[leaving_node] >= 0
        for node in source_path:
            flow[node] -= amount
        for node in target_path:
            flow[node] += amount

        # Reattach the subtree below the leaving edge via the entering edge.
        path, new_parent, sign = (
            (source_path, target, 1) if on_source_path else (target_path, source, -1)
        )
        new_flow = sign * amount
        for node in path[: path.index(leaving_node) + 1]:
            self.children[parent[node]].remove(node)
            self.children[new_parent].add(node)
            parent[node], new_parent = new_parent, node
            flow[node], new_flow = new_flow, -flow[node]
        for node in self._subtree(path[0]):
            self.height[node] -= sign * unit_saving

    def _path_to_root(self, node: int) -> list[int]:
        path = []
        while node is not None:
            path.append(node)
            node = self.parent[node]
        return path

    def _subtree(self, root: int) -> list[int]:
        """Return ``root`` and its descendants in breadth-first order."""
        nodes = [root]
        for node in nodes:
            nodes.extend(self.children[node])
        return nodes
