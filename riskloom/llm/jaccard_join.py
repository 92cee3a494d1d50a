"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are partitioned into neighbourhoods so that no similar pair (link) spans two of them, and identical shingle
sets are deduplicated into one point. Each neighbourhood is split into blocks of bounded size. A task takes one or two
blocks, indexes their count vectors in R-trees, verifies the candidate pairs left after pruning, and returns one row
per linked point, so pairs are never shuffled. In a neighbourhood with multiple blocks, points already known to be
connected are compared only with the remaining points.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskloom.llm.batches import map_rows
from riskloom.llm.cliques import find_central_sets
from riskloom.llm.components import connected_components, union_components
from riskloom.llm.count_tree import find_similar_pairs
from riskloom.llm.keys import left_join_lookup, left_join_skewed, anti_join
from riskloom.llm.neighbourhoods import SimilarityConfig, find_neighbourhoods
from riskloom.session import shuffle_partitions
from riskloom.workspace import materialize

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=5, percent=80)
SHINGLES_PER_BLOCK = 500_000
# Minimum shingle count per set when sizing blocks, which also bounds the number of sets in a block.
_MIN_LOAD = 250


def _to_shingle_sets(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    rows, lookahead = itertools.tee(rows)
    shingle_sets = similarity.shingle_sets(text for _, text, _ in lookahead)
    for (doc_id, _, neighbourhood), tokens in zip(rows, shingle_sets, strict=True):
        if neighbourhood is None or not len(tokens):
            yield doc_id, len(tokens), None, None, None
        else:
            yield doc_id, len(tokens), neighbourhood, xxh3_128_digest(
                tokens
            ), tokens.tobytes()


def _join_blocks(percent: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (_, first_block, second_block), members in itertools.groupby(
        rows, itemgetter(0, 1, 2)
    ):
        distinct_rows = (
            next(duplicates)[3:]
            for _, duplicates in itertools.groupby(members, itemgetter(4))
        )
        blocks, digests, doc_ids, copies, sets = zip(*distinct_rows, strict=True)
        split = None if first_block == second_block else blocks.count(first_block)
        roots = np.arange(len(sets))
        link_counts = np.zeros(len(sets), np.int64)
        weights = np.array(copies)
        for left, right in find_similar_pairs(
            [np.frombuffer(tokens, np.uint64) for tokens in sets], percent, split
        ):
            union_components(roots, left, right)
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
        for index in np.flatnonzero(link_counts):
            yield digests[index], doc_ids[index], doc_ids[roots[index]], int(
                link_counts[index]
            )


class _SimilarityJoin:
    """Self-join over materialized shingle sets. ``points`` holds the distinct sets that belong to a neighbourhood."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, block_shingles: int
    ):
        self.percent = similarity.percent
        self.block_shingles = block_shingles
        schema = "doc_id bigint, n_shingles bigint, neighbourhood bigint, digest binary, shingles binary"
        self.sets = materialize(
            map_rows(texts, partial(_to_shingle_sets, similarity), schema),
            "shingle-sets",
        )
        self.members = self.sets.filter("digest IS NOT NULL")
        points = self.members.groupBy("neighbourhood", "digest", "n_shingles").agg(
            F.min("doc_id").alias("point"), F.count_distinct("doc_id").alias("copies")
        )
        self.points = materialize(points, "points")

    def _blocks(self, condition: Column) -> Column:
        load = F.when(condition, F.greatest("n_shingles", F.lit(_MIN_LOAD))).otherwise(
            0
        )
        return F.ceil(F.sum(load) / self.block_shingles)

    def _large_neighbourhoods(self) -> DataFrame:
        sizes = self._blocks(F.lit(True)).alias("blocks"), F.count("*").alias("sets")
        return materialize(
            self.points.groupBy("neighbourhood").agg(*sizes).filter("blocks > 1"),
            "large-neighbourhoods",
        )

    def links_of(self, points: DataFrame) -> DataFrame:
        """Compare the points flagged as ``probe`` with all points in their neighbourhood.

        Return one row per linked point and block pair, with its number of ``links`` and its local component ``root``.
        """
        is_probe = F.col("probe")
        layout = points.groupBy("neighbourhood").agg(
            self._blocks(is_probe).alias("probing"),
            self._blocks(~is_probe).alias("resting"),
        )
        assignments = left_join_skewed(
            points, materialize(layout, "blocks"), "neighbourhood", "point"
        ).filter("probing > 0")
        assignments = assignments.selectExpr(
            "named_struct('id', point, 'digest', digest) AS key",
            "copies",
            "if(probe, pmod(xxhash64(digest), probing), probing + pmod(xxhash64(digest), resting)) AS block",
            "if(probe, probing + resting, probing) AS partners",
        )
        keyed_members = self.members.withColumn(
            "key", F.struct(F.col("doc_id").alias("id"), "digest")
        )
        partition_cols = ["neighbourhood", "first_block", "second_block"]
        partitioned = (
            left_join_lookup(
                keyed_members, materialize(assignments, "placement"), "key"
            )
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
            )
            .withColumns(
                {
                    "first_block": F.least("block", "partner"),
                    "second_block": F.greatest("block", "partner"),
                }
            )
            .select(*partition_cols, "block", "digest", "doc_id", "copies", "shingles")
            .repartition(shuffle_partitions(points.sparkSession), *partition_cols)
            .sortWithinPartitions(*partition_cols, "block", "digest")
        )
        schema = "digest binary, point bigint, root bigint, links bigint"
        return materialize(
            map_rows(partitioned, partial(_join_blocks, self.percent), schema), "links"
        )

    def all_links(self) -> DataFrame:
        """Return all links in the format of ``links_of``.

        The central points of a large neighbourhood form a clique, so their mutual links are counted by aggregation.
        """
        large_neighbourhoods = self._large_neighbourhoods()
        if large_neighbourhoods.isEmpty():
            return self.links_of(self.points.withColumn("probe", F.lit(True)))

        points = left_join_lookup(
            self.points,
            find_central_sets(self.members, large_neighbourhoods, self.percent),
            "digest",
        )
        central = points.filter("central")
        cliques = central.groupBy("neighbourhood").agg(
            F.min("point").alias("root"), F.sum("copies").alias("documents")
        )
        clique_members = left_join_skewed(
            central, materialize(cliques, "cliques"), "neighbourhood", "point"
        )
        probe_links = self.links_of(points.withColumn("probe", F.isnull("central")))
        return probe_links.union(
            clique_members.selectExpr("digest", "point", "root", "documents - copies")
        )

    def spanning_links(self) -> DataFrame:
        """Return enough links to span every component, at a cost linear in the size of a near-duplicate cluster.

        A block-sized sample of each neighbourhood is compared with all its points. In a large neighbourhood, this
        merges most points into one main component. Pairs within it cannot change connectivity, so the second pass
        probes only the remaining points.
        """
        large_neighbourhoods = self._large_neighbourhoods()
        points = left_join_skewed(
            self.points, large_neighbourhoods, "neighbourhood", "point"
        )
        links = self.links_of(
            points.withColumn(
                "probe", F.expr("pmod(hash(digest), coalesce(blocks, 1)) = 0")
            )
        )
        if large_neighbourhoods.isEmpty():
            return links

        initial_components = connected_components(links.select("point", "root")).toDF(
            "point", "component"
        )
        points = left_join_lookup(
            points.filter("blocks > 1"), initial_components, "point"
        )
        points = points.withColumn("component", F.coalesce("component", "point"))
        component_sizes = points.groupBy("neighbourhood", "component").count()
        main_components = component_sizes.groupBy("neighbourhood").agg(
            F.max_by("component", "count").alias("main")
        )
        points = left_join_skewed(
            points,
            materialize(main_components, "main-components"),
            "neighbourhood",
            "point",
        )
        return links.union(
            self.links_of(
                points.withColumn("probe", F.col("component") != F.col("main"))
            )
        )

    def components(self, links: DataFrame) -> DataFrame:
        """Return the ``component_id`` of each ``doc_id`` that is linked to another document."""
        doc_points = left_join_skewed(
            self.members, self.points.select("digest", "point"), "digest", "doc_id"
        )
        edges = doc_points.select("doc_id", "point").union(
            links.select("point", "root")
        )
        return connected_components(edges).toDF("doc_id", "component_id")


def _with_neighbourhoods(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return left_join_lookup(
        texts,
        find_neighbourhoods(texts.filter("doc_id IS NOT NULL"), similarity),
        "doc_id",
    )


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``n_links`` for each row.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. Null texts and texts without words have no
    shingles and no links. Rows with a null id have no links and no component. Rows with the same id share a
    component, and duplicate rows count as one document. Counting links requires comparing each text that is far from
    the centre of its near-duplicate cluster with the whole cluster; ``drop_near_duplicates`` avoids that cost.
    """
    join = _SimilarityJoin(
        _with_neighbourhoods(docs, similarity), similarity, block_shingles
    )
    links = join.all_links()
    degrees = (
        links.select("digest", "links")
        .union(join.points.select("digest", F.col("copies") - 1))
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"))
    )
    doc_degrees = left_join_skewed(
        join.sets.drop("shingles"),
        materialize(degrees, "link-counts"),
        "digest",
        "doc_id",
    )
    return left_join_lookup(doc_degrees, join.components(links), "doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Keep the document with the smallest id in each component, as defined by ``cluster_similar_documents``.

    Rows with a null id or no words have no links and are kept. Rows with the same id and text are deduplicated.
    """
    join = _SimilarityJoin(
        _with_neighbourhoods(docs, similarity).filter("neighbourhood IS NOT NULL"),
        similarity,
        block_shingles,
    )
    duplicates = join.components(join.spanning_links()).filter("doc_id != component_id")
    deduplicated = anti_join(
        docs, F.col("doc_id"), duplicates.selectExpr("doc_id AS key")
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduplicated
    return deduplicated.dropDuplicates(["doc_id", "text"])
