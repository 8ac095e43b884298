"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, nullif

from hopboard.operators.skew import lookup_join
from hopboard.storage import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _rewire_edges(
    edges: DataFrame, new_high: Column, new_low: Column
) -> tuple[DataFrame, bool]:
    """Materialize the deduplicated edges with new endpoints, and return them with whether any edge changed."""
    changed = bool_or((new_high != col("high")) | (new_low != col("low")))
    rewired = materialize(
        edges.groupBy(new_high.alias("high"), new_low.alias("low")).agg(
            changed.alias("moved")
        )
    )
    return rewired.drop("moved"), not rewired.filter("moved").isEmpty()


def _large_star(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return _rewire_edges(joined, col("high"), coalesce("least", "low"))


def _small_star(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return _rewire_edges(joined, coalesce(nullif("low", "least"), "high"), col("least"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the minimum node reachable via undirected ``input_edges`` (``a``, ``b``).

    The minimum nodes themselves are omitted. Each iteration roughly halves path lengths, and a
    neighbourhood is only ever aggregated to its minimum, so nodes of any degree are safe.
    """
    canonical_edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(canonical_edges.distinct())
    changed = True
    while changed:
        edges, large_star_changed = _large_star(edges)
        edges, small_star_changed = _small_star(edges)
        changed = large_star_changed or small_star_changed
    return edges.select(col("high").alias("node"), col("low").alias("component"))
