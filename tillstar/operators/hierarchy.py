"""Operators for parent-child hierarchies of arbitrary depth, which may contain cycles.

Both traversals use pointer doubling: each iteration replaces a node's pointer with its target's pointer,
so depth n takes log n iterations. Each iteration holds one row per node; the transitive closure is never built.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from tillstar.operators.frames import aggregate, derive, project
from tillstar.operators.joins import header_join, key_lookup
from tillstar.session import materialize, materialize_with_count


def hierarchy_flatten(
    nodes: DataFrame, key: str, parent_key: str, label: str, parent_label: str
) -> DataFrame:
    """Add the label of each node's direct parent, or null if it has none."""
    parents = project(nodes, _parent=key, **{parent_label: label})
    return key_lookup(nodes, parents, parent_key, "_parent", spread_by=key).drop(
        "_parent"
    )


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Return the nodes that belong to a cycle, each labeled with the smallest node ID in that cycle.

    Paths that reach a root are dropped. Once doubling stops shrinking the set of target nodes, only cycle
    nodes remain in it. Every cycle is fully traversed when the path length reaches the size of that set.
    """
    paths = project(edges.where("up IS NOT NULL"), "node", "up", ring="node")
    target_count = None
    for iteration in count(1):
        doubled_paths = header_join(
            paths, project(paths, up="node", beyond="up", ring_ahead="ring"), "up"
        )
        paths = materialize(
            project(doubled_paths, "node", up="beyond", ring="least(ring, ring_ahead)")
        )
        target_nodes = project(paths, node="up").distinct()
        previous_count = target_count
        target_count = target_nodes.count()
        if target_count == 0 or (
            target_count == previous_count and 2**iteration >= target_count
        ):
            break
    return paths.join(target_nodes, "node").drop("up")


def _subtree_totals(forest: DataFrame) -> DataFrame:
    """Compute each node's root, depth, subtree size and subtree total. The input must be acyclic."""
    value_type = dict(forest.dtypes)["total"]
    is_active = "up IS NOT NULL"
    initial_paths = derive(
        forest, root="coalesce(up, node)", depth=f"bigint({is_active})", size="1L"
    )
    paths, active_count = materialize_with_count(initial_paths, is_active)
    while active_count:
        ancestors = project(paths, target="node", above="struct(up, root, depth)")
        descendant_totals = aggregate(
            paths, ["up AS node"], size_below="sum(size)", total_below="sum(total)"
        )
        doubled_paths = project(
            key_lookup(
                paths.join(descendant_totals, "node", "left"),
                ancestors,
                "up",
                "target",
                spread_by="node",
            ),
            "node",
            up="above.up",
            root="coalesce(above.root, root)",
            depth="depth + coalesce(above.depth, 0)",
            size="size + coalesce(size_below, 0)",
            total=f"CAST(total + coalesce(total_below, 0) AS {value_type})",
        )
        paths, active_count = materialize_with_count(doubled_paths, is_active)
    return paths


def hierarchy_rollup(
    nodes: DataFrame, key: str, parent_key: str, measure: str
) -> DataFrame:
    """Add ``ancestor_count``, ``descendant_count`` and ``tree_total``, the subtree sum of ``measure``.

    Traversal stops at a null or missing parent. Nodes in a cycle count as ancestors of each other,
    but not of themselves.
    """
    nodes = materialize(nodes)
    edges = project(
        hierarchy_flatten(nodes, key, parent_key, key, "_listed"),
        node=key,
        up="_listed",
        total=measure,
    )
    cycles = _find_cycles(edges)

    # Break each cycle by making its nodes roots, then sum their subtrees to get the cycle's totals.
    forest = project(
        edges.join(cycles, "node", "left"),
        "node",
        "total",
        up="CASE WHEN ring IS NULL THEN up END",
    )
    subtrees = _subtree_totals(forest)
    cycle_totals = aggregate(
        subtrees.join(cycles, "node"),
        ["ring"],
        members="count(*)",
        ring_size="sum(size)",
        ring_total="sum(total)",
    )
    cycle_totals_by_node = header_join(cycles, cycle_totals, "ring").withColumnRenamed(
        "node", "member"
    )
    totals = project(
        key_lookup(subtrees, cycle_totals_by_node, "root", "member", spread_by="node"),
        f"node AS {key}",
        ancestor_count="depth + coalesce(members - 1, 0)",
        descendant_count="if(node = member, ring_size, size) - 1",
        tree_total="if(node = member, ring_total, total)",
    )
    return nodes.join(totals, key)
