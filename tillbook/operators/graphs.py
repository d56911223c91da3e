"""Graph reachability using iterative joins. The iteration count is logarithmic in the depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.frames import make_struct
from tillbook.operators.joins import join_lookup
from tillbook.runtime import materialize


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return all (``node``, ``ancestor``) pairs, including self-pairs, given one parent per node.

    A null or unknown ``parent`` ends a path, and cycles are traversed once. Uses path doubling:
    each iteration extends the paths of exactly n steps by the known paths of up to n steps.
    """
    node, parent = F.col("node"), F.col("parent")
    edges = join_lookup(
        parents.filter(parent != node),
        parents.select(node.alias("parent")),
        ["parent"],
        "left_semi",
    )
    paths, max_steps = _materialise_paths(
        edges.select(node, parent.alias("ancestor"), F.lit(1).alias("steps"))
    )
    depth = 1
    while max_steps == depth:
        extensions = paths.withColumnRenamed("node", "via").withColumn(
            "steps", F.col("steps") + depth
        )
        extended_paths = (
            paths.filter(F.col("steps") == depth)
            .select(node, F.col("ancestor").alias("via"))
            .join(extensions, "via")
            .filter(F.col("ancestor") != node)
            .drop("via")
        )
        grouped_paths = paths.unionByName(extended_paths).groupBy(node, "ancestor")
        paths, max_steps = _materialise_paths(
            grouped_paths.agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return paths.drop("steps").unionByName(parents.select(node, node.alias("ancestor")))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum ``root``, given edges (``a``, ``b``).

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star. The edge count never grows,
    and a node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = input_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = materialize(edges.distinct(), "links")
        min_neighbours, converged = _find_min_neighbours(edges)
        if converged:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = _small_star(materialize(_large_star(edges, min_neighbours), "links"))


def _materialise_paths(paths: DataFrame) -> tuple[DataFrame, int | None]:
    materialized = materialize(paths, "paths")
    return materialized, materialized.agg(F.max("steps")).first()[0]


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's minimum smaller neighbour, and whether all such nodes have degree 1."""
    endpoints = F.array(
        make_struct(node=F.col("high"), below=F.col("low")),
        make_struct(node=F.col("low"), below=F.lit(None)),
    )
    nodes = (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.min("below").alias("least"), F.count("*").alias("links"))
        .filter(F.col("least").isNotNull())
    )
    materialized = materialize(nodes, "neighbours")
    return materialized.drop("links"), materialized.filter(F.col("links") > 1).isEmpty()


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_by_low = min_neighbours.withColumnRenamed("node", "low")
    joined = join_lookup(edges, min_by_low, ["low"], "left", salt_by=["high"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return join_lookup(edges, min_neighbours, ["high"], salt_by=["low"]).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
