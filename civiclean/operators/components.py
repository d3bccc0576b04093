"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains collapse in a
logarithmic number of iterations, and a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.operators.frames import unpivot_cases
from civiclean.operators.joins import lookup_join
from civiclean.workspace import IterationCheckpointer


def _with_lowest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    lowest_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, lowest_neighbours, [endpoint])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    return _with_lowest_neighbour(edges, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_lowest_neighbour(edges, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        unpivot_cases("end", high={"node": "high"}, low={"node": "low"})
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("leaf")
    )
    return degrees.filter("leaf AND edges > 1").isEmpty()


def label_components(nodes: DataFrame, node_column: str, pairs: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node reachable from each node via the edges in ``pairs`` (two columns)."""
    endpoints = F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias(
        "low"
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(pairs.select(*endpoints).filter("high <> low"))
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)).distinct())
    labelled = lookup_join(nodes, edges.toDF(node_column, "component"), [node_column])
    return labelled.withColumn("component", F.coalesce("component", node_column))
