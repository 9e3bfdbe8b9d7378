"""Connected components of an edge list, with local contraction in each task before any distributed iteration."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.workers import prepare_python_workers
from windrow.plans.components import connected_components
from windrow.plans.joins import join_large, join_lookup
from windrow.plans.lineage import coalesce_to_cores, checkpoint_rows

EDGES_PER_TASK = 1 << 20


def linked_groups(links: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, identified by a member node.

    Edges are hash-partitioned on both endpoints to avoid skew from high-degree nodes. Each task contracts about
    ``links_per_task`` edges into star graphs. Only stars that share nodes across tasks need a distributed merge.
    """
    links = checkpoint_rows(links.select("a", "b"))
    num_buckets = max(1, math.ceil(coalesce_to_cores(links).count() / links_per_task))
    bucketed_df = links.withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(num_buckets))
    )
    stars_df = (
        prepare_python_workers(bucketed_df)
        .groupBy("share")
        .applyInArrow(_contract_edges, "node long, component long")
    )
    stars_df = checkpoint_rows(stars_df.coalesce(num_buckets))
    if num_buckets == 1:
        return stars_df

    labels_df = checkpoint_rows(
        stars_df.groupBy("node").agg(F.min("component").alias("component"))
    )
    component_edges_df = join_large(
        stars_df.toDF("node", "a"), labels_df.toDF("node", "b"), ["node"]
    ).select("a", "b")
    label_mapping_df = (
        connected_components(component_edges_df)
        .select("node", "component")
        .toDF("component", "merged")
    )
    merged_df = join_lookup(labels_df, label_mapping_df, ["component"], "left")
    return checkpoint_rows(
        merged_df.select("node", F.coalesce("merged", "component").alias("component"))
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]`` for every i. ``roots`` maps each index to its set's smallest member."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    roots = union_sets(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})
