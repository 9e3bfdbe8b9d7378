"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.plans.lineage import checkpoint_rows, written
from windrow.sources.folders import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by the undirected edges (``a``, ``b``).

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours. The graph
    shrinks by a constant factor, so even a chain takes only O(log n) iterations. The label is an arbitrary
    member of the component. All joins are between materialised tables, so adaptive query execution
    can split the skewed partitions of high-degree nodes.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        contractions = []
        for iteration in count():
            edges = written(_normalize_edges(edges), f"{scratch_dir}/edges-{iteration}")
            if edges.isEmpty():
                break
            contractions.append(
                written(
                    _find_min_neighbours(edges, seed=iteration),
                    f"{scratch_dir}/merges-{iteration}",
                )
            )
            edges = _relabel(
                _relabel(edges, "a", contractions[-1]), "b", contractions[-1]
            )

        # Propagate labels from the smallest graph back to the largest, so each table is shuffled only once.
        labels = contractions.pop() if contractions else edges.toDF("node", "component")
        for contraction in reversed(contractions):
            labels = _relabel(contraction, "component", labels)
        return checkpoint_rows(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    return (
        df.join(label_lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("_label", node_col))
        .drop("_label")
    )
