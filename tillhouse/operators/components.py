"""Connected components by randomised contraction.

Each iteration maps every node to the lowest-hash member of its neighbourhood, itself included,
and rewrites the edges to connect those targets. Using a new hash per iteration shrinks any graph
by a constant factor, so paths of any length converge in logarithmically many iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The first
iteration orders by node ID instead, so a star centred on its smallest node contracts in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.lookup import fits_broadcast, lookup
from tillhouse.operators.relational import aggregate, project
from tillhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` label, given edges between ``a`` and ``b``.

    Neighbours are aggregated rather than collected, so a high-degree node costs no more than its
    edges. Each iteration reads materialized tables, which keeps plans short and recovery cheap.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges, "a", "b"), "links")
    while not edges.isEmpty():
        mapping = materialize(_choose_merge_targets(edges, seed=len(mappings)), "moves")
        partly_remapped = lookup(edges, mapping.toDF("a", "new_a"), "a")
        remapped = lookup(
            partly_remapped, mapping.toDF("b", "new_b"), "b", census=edges
        )
        edges = materialize(_deduplicate_edges(remapped, "new_a", "new_b"), "links")
        mappings.append(mapping)

    # Propagate labels backwards from the last (smallest) iteration to the first.
    labels = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        target_labels = (
            labels if fits_broadcast(labels) else materialize(labels, "labels")
        )
        joined_df = lookup(
            mapping, target_labels.toDF("target", "label"), "target", "left"
        )
        labels = project(joined_df, "node", label="coalesce(label, target)")
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    non_loop_edges = edges.filter(f"{src} != {dst}")
    return project(
        non_loop_edges, a=f"least({src}, {dst})", b=f"greatest({src}, {dst})"
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority_expr(node: str) -> str:
        return f"xxhash64({seed}, {node})" if seed else node

    min_endpoint = f"if({priority_expr('a')} < {priority_expr('b')}, a, b) AS choice"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
    return aggregate(
        candidates, "node", target=f"min_by(choice, {priority_expr('choice')})"
    )
