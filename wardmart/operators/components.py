"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wardmart.scratch import ScratchSpace

# Most graphs are stars centred on their minimum node, so ordering by node id converges immediately.
_STEPS_BY_NODE_ORDER = 2


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the connected components of an undirected graph with edges ``(a, b)``.

    Returns ``node``, ``component`` (its minimum node) and ``size``. Self-loops are ignored.

    Each iteration maps every node to the one with the lowest hash among itself and its neighbours.
    This shrinks the graph by a constant factor regardless of topology, so a chain of n nodes takes
    about log n iterations, and the total cost is a small multiple of the first iteration's.
    """
    edges = scratch.pin(edges.filter("a != b"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(scratch.pin(_choose_representatives(edges, seed=len(mappings))))
        edges = scratch.pin(_contract_edges(edges, mappings[-1]))

    assignments = mappings.pop()
    while mappings:
        assignments = _resolve_representatives(mappings.pop(), assignments)
    assignments = scratch.pin(assignments)
    components = assignments.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return assignments.join(scratch.pin(components), "leader").drop("leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priority_a, priority_b = (
        col(endpoint) if seed < _STEPS_BY_NODE_ORDER else xxhash64(lit(seed), endpoint)
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            when(priority_a <= priority_b, col("a"))
            .otherwise(col("b"))
            .alias("lower_end"),
            least(priority_a, priority_b).alias("draw"),
        )
        .groupBy("node")
        .agg(min_by("lower_end", "draw").alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    endpoints = ("leader_a", "leader_b")
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
    )


def _resolve_representatives(
    representatives: DataFrame, final_representatives: DataFrame
) -> DataFrame:
    """Map one iteration's representatives to their final representatives from later iterations."""
    return representatives.join(
        final_representatives.toDF("leader", "final"), "leader", "left"
    ).select("node", coalesce("final", "leader").alias("leader"))
