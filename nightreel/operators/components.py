"""Connected components by repeated contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from nightreel.operators.joins import skew_join
from nightreel.sources.workspace import materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` linked to another by an edge (`a`, `b`) to its `component` representative.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. This removes a constant fraction of the nodes regardless of topology, so even a long
    chain needs only a logarithmic number of iterations, each on a smaller graph than the last.
    """
    mappings = []
    for iteration in count():
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_and_measure(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        mappings.append(_find_merge_targets(edges, iteration))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidates = [
        struct(
            xxhash64(lit(iteration), endpoint).alias("draw"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("node", "other")
    ]
    return directed_edges.groupBy("node").agg(
        F.min(least(*candidates))["node"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, if it has one."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
