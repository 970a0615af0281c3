"""Connected components and PageRank over edge tables.

Both stage intermediate state to shared storage, so losing an executor recomputes at most a few
iterations. Neighbourhoods are reduced by aggregation, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit

from vacantia.operators.joins import join_summary
from vacantia.sources.scratch import stage, stage_with_metrics

# A node with more arcs (directed edges) than this is a hot key and is split across tasks.
ARCS_PER_TASK = 200_000

_STEPS_PER_STAGE = 7


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = join_summary(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return join_summary(edges, min_neighbours, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its component's ``root``.

    The root is the component's minimum node; roots themselves are not listed. Each round of the
    large-star and small-star steps (Kiveris et al., 2014) roughly halves the length of a path.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = stage(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    arcs_per_task: int = ARCS_PER_TASK,
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations, starting from uniform scores.

    ``edges`` contains each undirected edge once, as its two nodes and a positive weight. Returns
    ``node``, its ``degree`` and its ``score``; the scores sum to 1.
    """
    both_directions = "stack(2, a, b, b, a) AS (node, target)"
    arcs = stage(edges.toDF("a", "b", "weight").selectExpr(both_directions, "weight"))
    degree_aggs = (count("*").alias("degree"), F.sum("weight").alias("strength"))
    nodes, metrics = stage_with_metrics(
        arcs.groupBy("node").agg(*degree_aggs), nodes=count("*"), widest=F.max("degree")
    )
    uniform_score = 1 / max(metrics["nodes"], 1)
    new_score = (1 - damping) * uniform_score + damping * expr(
        "sum(score * weight / strength)"
    )
    update_aggs = (*degree_aggs, new_score.alias("score"))
    target = col("target").alias("node")

    # Unless a hot key must be split, a plain join reuses the aggregation's partitioning, so each
    # iteration needs only one shuffle.
    join = join_summary if (metrics["widest"] or 0) > arcs_per_task else DataFrame.join
    scores = nodes.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_STAGE == 0:
            scores = stage(scores)
        scores = join(arcs, scores, "node").groupBy(target).agg(*update_aggs)
    return scores.drop("strength")
