"""Brute-force reference implementations of the graph algorithms, over (member, group) pairs."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable

Memberships = Iterable[tuple[int, Hashable]]


def index_memberships(memberships: Memberships) -> tuple[dict, dict]:
    """Return the member-to-groups and group-to-members mappings."""
    groups = defaultdict(set)
    members = defaultdict(set)
    for member, group in memberships:
        groups[member].add(group)
        members[group].add(member)
    return groups, members


def distances(memberships: Memberships, source: int) -> dict[int, int]:
    """Return the BFS distance from ``source`` to every reachable member."""
    groups, members = index_memberships(memberships)
    depths, queue = {source: 0}, deque([source])
    while queue:
        member = queue.popleft()
        for neighbor in (
            set().union(*(members[group] for group in groups[member])) - depths.keys()
        ):
            depths[neighbor] = depths[member] + 1
            queue.append(neighbor)
    return depths


def find_connected_components(memberships: Memberships) -> dict[int, set[int]]:
    """Map each member to its connected component, which includes the member itself."""
    components: dict[int, set[int]] = {}
    for member, _ in memberships:
        if member not in components:
            component = set(distances(memberships, member))
            components.update(dict.fromkeys(component, component))
    return components


def influence(
    memberships: Memberships, iterations: int, damping: float
) -> dict[int, float]:
    """Return each member's PageRank after the given number of iterations."""
    groups, members = index_memberships(memberships)
    scores = dict.fromkeys(groups, 1.0)
    for _ in range(iterations):
        contributions = {
            group: sum(scores[member] / len(groups[member]) for member in member_ids)
            / len(member_ids)
            for group, member_ids in members.items()
        }
        scores = {
            member: 1
            - damping
            + damping * sum(contributions[group] for group in group_ids)
            for member, group_ids in groups.items()
        }
    return scores
