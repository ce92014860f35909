"""Table operators over edges, states and ranks."""

from rankloom.operators.contributions import merge_ranks, rank_contributions, sum_contributions
from rankloom.operators.graph import (
    attach_ranks,
    build_adjacency,
    checked_ids,
    count_nodes,
    in_degrees,
    in_links,
    node_ids,
    out_degrees,
    require_ids,
    seed_ranks,
    state_edges,
)

__all__ = [
    "build_adjacency",
    "checked_ids",
    "count_nodes",
    "in_degrees",
    "in_links",
    "node_ids",
    "out_degrees",
    "require_ids",
    "seed_ranks",
]
