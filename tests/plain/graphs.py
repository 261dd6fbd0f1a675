"""Reference implementations of the graph and sequence algorithms."""

from collections import defaultdict


def components(nodes, memberships) -> dict:
    """Map each node to the minimum node and size of its connected component. Nodes sharing a key are connected."""
    component_by_node = {node: {node} for node in nodes}
    first_node_by_key = {}
    for node, key in memberships:
        node_component = component_by_node[node]
        key_component = component_by_node[first_node_by_key.setdefault(key, node)]
        if node_component is not key_component:
            smaller, larger = sorted((node_component, key_component), key=len)
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        node: (min(members), len(members))
        for node, members in component_by_node.items()
    }


def follow_pointers(pointers: dict, node) -> tuple | None:
    """Return the terminal node of a pointer chain and the hop count, or None if the chain has a cycle."""
    for hops in range(1, len(pointers) + 1):
        node = pointers[node]
        if node not in pointers:
            return node, hops
    return None


def nearest(edges, goals: set) -> dict:
    """Map each non-goal node that can reach a goal to (hop count, nearest goal). Ties go to the smallest goal."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    nearest_goals = {}
    for start in adjacency.keys() - goals:
        frontier, visited, hops = {start}, {start}, 0
        while frontier and not frontier & goals:
            frontier = {
                target for node in frontier for target in adjacency.get(node, ())
            } - visited
            visited, hops = visited | frontier, hops + 1
        if frontier:
            nearest_goals[start] = hops, min(frontier & goals)
    return nearest_goals


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for index, right_word in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_word == right_word
                else max(prev_row[index + 1], row[-1])
            )
    return row[-1]
