"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.keys import left_join_skewed
from riskloom.workspace import materialize

MAX_EDGES_PER_TASK = 1_000_000


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each index pair in place. ``roots`` maps each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, endpoints = np.unique(
            np.hstack(edge_arrays).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_components(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _remap_column(
    df: DataFrame, column: str, mapping: DataFrame, id_col: str
) -> DataFrame:
    """Replace a column's values using an (old, new) mapping table, leaving unmapped values unchanged."""
    joined = left_join_skewed(df, mapping.toDF(column, "renamed"), column, id_col)
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest id in its ``component``.

    Each iteration relabels every node with the id of its lowest-hash neighbour, which shrinks any graph by a
    constant factor. Iterations use aggregations and salted joins, so there is no limit on node degree. Once the
    contracted graph has at most ``task_edges`` edges, a single task computes the remaining components.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.filter("a != b").selectExpr(
            "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
        )
        return materialize(ordered.distinct(), "edges")

    edges = normalize_edges(edges.toDF("a", "b"))
    contractions = []
    while edges.count() > task_edges:
        iteration = F.lit(len(contractions))
        endpoints = [
            F.struct(F.xxhash64(name, iteration).alias("rank"), F.col(name).alias("id"))
            for name in "ab"
        ]
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("offer"),
        )
        labels = candidates.groupBy("node").agg(
            F.min_by("offer.id", "offer.rank").alias("component")
        )
        contractions.append(labels := materialize(labels, "contraction"))
        edges = normalize_edges(
            _remap_column(_remap_column(edges, "a", labels, "b"), "b", labels, "a")
        )

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _find_local_components, "node bigint, component bigint"
        ),
        "components",
    )
    if not contractions:
        return components
    for labels in reversed(contractions):
        components = materialize(
            _remap_column(labels, "component", components, "node"), "components"
        )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest")),
        "component-names",
    )
    return materialize(
        _remap_column(components, "component", min_ids, "node"), "components"
    )
