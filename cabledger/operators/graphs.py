"""Connected components and PageRank for graphs stored as edge lists.

Both algorithms iterate joins and aggregations until convergence. Each pass ends in a checkpoint,
which keeps query plans short and limits recomputation after an executor failure to one pass.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, posexplode, when

from cabledger.operators.joins import join_aggregates
from cabledger.scratch import materialize, create_scratch_folder
from cabledger.session import SHUFFLE_PARTITIONS, get_shuffle_partitions

# Each pass roughly halves path lengths, so no real graph approaches this limit.
MAX_STAR_PASSES = 200
STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots themselves have no row. This is the large-star / small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    oriented_edges = (
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    stars = materialize(oriented_edges.distinct())
    for _ in range(MAX_STAR_PASSES):
        if _has_converged(stars):
            return stars
        stars = materialize(_small_star(_large_star(stars)))
    raise RuntimeError(f"the groups have not settled after {MAX_STAR_PASSES} passes")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_aggregates(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "ifnull(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        join_aggregates(edges, min_neighbours, ["node"])
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.min("is_root").alias("is_root")
    )
    return degrees.filter("is_root = 0 AND links > 1").isEmpty()


def pagerank(
    nodes: DataFrame,
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute PageRank: the `share` of time that a random walk spends at each `node`.

    `transitions` holds the probability (`chance`) of moving from each `source` to each `target`.
    The walk follows an edge with probability `damping`; otherwise, or at a dangling node, it
    restarts at a random node.

    A node's restarts are its visits minus its inflow. Iteration stops when restarts are equal
    across all nodes within `tolerance`, which then also bounds each share's relative error.
    """
    # Every step has the same plan, so disable AQE. Replanning would only add overhead and hide
    # from the next step that edges and visits are already partitioned by node.
    session = nodes.sparkSession.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.useIdInClassName", "false")
    session.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(nodes.sparkSession))

    # Zero-probability self-loops retain nodes that have no incoming edges.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS chance", "true AS stays"
    )
    edges = _copy_to_session(
        self_loops.unionByName(transitions, allowMissingColumns=True), session
    )
    edges = materialize(edges.repartition("source"))
    ranks = edges.filter("stays").selectExpr("source AS node", "0D AS inflow")
    mean_restarts = 1.0

    # Each step scales the error by at most `damping`. Stop once it is well below double precision.
    for _ in range(math.ceil(math.log(1e-32, damping) / STEPS_PER_PASS)):
        for _ in range(STEPS_PER_PASS):
            ranks = _pagerank_step(edges, ranks, mean_restarts, damping)
        ranks = materialize(ranks)
        restarts = col("visits") - col("inflow")
        total_visits, mean_restarts, spread = ranks.agg(
            F.sum("visits"), avg(restarts), F.max(restarts) - F.min(restarts)
        ).first()
        if total_visits is None or spread <= tolerance * mean_restarts:
            shares = ranks.select(
                "node", (col("visits") / lit(total_visits)).alias("share")
            )
            return _copy_to_session(shares, nodes.sparkSession)
    raise RuntimeError(
        f"the shares stay {spread / mean_restarts:.1e} apart, not within {tolerance}"
    )


def _copy_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Copy a DataFrame to another session via Parquet files in the shared scratch folder."""
    path = f"{create_scratch_folder(rows.sparkSession, 'graph')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _pagerank_step(
    edges: DataFrame, ranks: DataFrame, restarts: float, damping: float
) -> DataFrame:
    """Run one iteration, returning each node's updated `visits` and resulting `inflow`."""
    visits = ranks.select("node", col("inflow") + restarts).toDF("source", "visits")
    return (
        edges.join(visits.hint("shuffle_hash"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            F.max(when(col("stays"), col("visits"))).alias("visits"),
            (F.sum(col("visits") * col("chance")) * damping).alias("inflow"),
        )
    )
