"""Partition documents into neighbourhoods that must be indexed together, so the Jaccard join can be distributed.

Two similar sets differ in at most ``k`` tokens, and so in at most ``k`` of their hash groups (Deng, Li, Wen and
Feng, 2015). Each document therefore selects the ``k + 1`` groups whose signatures are rarest in the corpus: any
similar document selects at least one of them too. A neighbourhood is a connected component of documents that share
selected groups. No similar pair spans two neighbourhoods, and common lines or passages do not create one.

In a large corpus, unrelated documents occasionally share a rare group, and these spurious edges would chain more and
more of them into one neighbourhood. To prevent this, each document selects ``2 * d`` extra groups and then prunes the
``d`` with the weakest edges. Two similar documents share ``2 * d + 1`` selected groups, so at least one survives
pruning in both.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    map_batches,
    map_groups,
    lengths_to_offsets,
    slice_batches,
)
from riskloom.llm.components import connected_components
from riskloom.llm.count_tree import assign_token_groups
from riskloom.llm.word_hashes import hash_words, chunk_texts
from riskloom.session import shuffle_partitions

# 2^64 divided by the golden ratio, the usual odd multiplier for combining hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hash groups per token that may differ. The extra groups let a document skip its most frequent ones.
_GROUPS_PER_DIFFERENCE = 1.5
_MIN_GROUPS = 32
_TEXT_BYTES_PER_BUCKET = 12 * 1024 * 1024
# A signature is hot if it occurs more than this many times in one batch of documents.
_HOT_SIGNATURE_THRESHOLD = 4
# A document may prune one weak group for every this many spare (skippable) groups.
_SPARE_PER_WEAK_GROUP = 8

_NUMPY_TYPES = {"bigint": np.int64, "int": np.int32, "tinyint": np.int8}
_DOCUMENT_FIELDS = {"doc_id": "bigint", "size_class": "tinyint", "spare": "int"}
_POSTING_FIELDS = _DOCUMENT_FIELDS | {"signature": "bigint", "weight": "int"}
_EDGE_FIELDS = _DOCUMENT_FIELDS | {"holders": "bigint", "hub": "bigint"}
_COUNTED_POSTING_FIELDS = _POSTING_FIELDS | _EDGE_FIELDS


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in ``words`` and the minimum Jaccard similarity in ``percent`` for two texts to match.

    Results are exact at any threshold. Below about 70%, neighbourhoods grow large and the join becomes slow.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the percentage must be from 1 to 100."
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        return next(self.shingle_sets([text]))

    def shingle_sets(self, texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
        """Yield the ``shingles`` of each text in order, hashing the texts in batches."""
        for chunk in chunk_texts(texts):
            hashes, offsets = hash_words(chunk)
            windows = _window_hashes(hashes, self.words)
            for start, end in itertools.pairwise(offsets.tolist()):
                if end - start < self.words:
                    yield _window_hashes(hashes[start:end], end - start)
                else:
                    tokens = np.sort(windows[start : end - self.words + 1])
                    yield tokens[_run_start_mask(tokens)]

    def most_different(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between two similar sets of at most these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    combined = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return combined


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def _find_sorted_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``values``, and the start and length of each run of equal sorted values."""
    order = np.argsort(values)
    starts = np.flatnonzero(_run_start_mask(values[order]))
    return order, starts, np.diff(starts, append=len(values))


def _generate_signatures(
    tokens: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield (group signatures, size class, spare group count) for each class an equal or larger match could be in.

    A size class covers sizes up to a power of two and determines the number of groups. Two similar sets can have no
    group in common only if both have very few non-empty groups, so such sets also get a class-wide fallback signature.
    """
    size = len(tokens)
    max_match_size = len(tokens) * 100 // similarity.percent
    for size_class in range(
        (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
    ):
        class_max = 2**size_class
        n_groups = max(
            _MIN_GROUPS,
            math.ceil(
                _GROUPS_PER_DIFFERENCE * similarity.most_different(class_max, class_max)
            ),
        )
        group_hashes = np.add.reduceat(
            tokens,
            np.flatnonzero(_run_start_mask(assign_token_groups(tokens, n_groups))),
        )
        spare = (
            len(group_hashes)
            - similarity.most_different(size, min(class_max, max_match_size))
            - 1
        )
        if spare < 0:
            group_hashes = np.append(group_hashes, np.uint64(0))
        yield (group_hashes + size_class).view(np.int64), size_class, max(spare, 0)


def _flat_schema(fields: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def _packed_schema(fields: Mapping[str, str]) -> str:
    packed = dict.fromkeys(fields, "binary") | {"doc_id": "array<bigint>"}
    return _flat_schema({"bucket": "bigint", **packed, "batch": "bigint"})


def _pack_entries(
    entries: Mapping[str, np.ndarray], bucket: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket: ids as an array, other fields as binary so Spark copies them in bulk."""
    sizes = np.bincount(bucket)
    order = np.argsort(bucket.astype(np.min_scalar_type(len(sizes))), kind="stable")
    nonempty = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[nonempty])

    def pack_column(name: str) -> pa.Array:
        values = entries[name][order]
        if name == "doc_id":
            return pa.ListArray.from_arrays(offsets, pa.array(values))
        byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(nonempty), [None, byte_offsets, pa.py_buffer(values)]
        )

    return pa.record_batch(
        {"bucket": nonempty, **{name: pack_column(name) for name in entries}}
    )


def _unpack_entries(
    table: pa.Table, fields: Mapping[str, str]
) -> dict[str, np.ndarray]:
    def unpack_column(name: str) -> np.ndarray:
        if name == "doc_id":
            return np.concatenate(
                [chunk.flatten().to_numpy() for chunk in table[name].chunks]
            )
        return np.frombuffer(
            b"".join(table[name].to_numpy()), _NUMPY_TYPES[fields[name]]
        )

    return {name: unpack_column(name) for name in fields}


def _bucket_signatures(
    similarity: SimilarityConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each document batch's signatures into one row per bucket. The smallest id identifies the ``batch``.

    For a hot signature, only one representative entry is sent to its bucket, weighted by the total count. The entry
    with the smallest id is used, so that all groups of a duplicate document map to the same hub. The others get zero
    weight and are spread across buckets, so a frequent signature cannot cause skew.
    """
    for batch in slice_batches(batches):
        sets = zip(
            batch["doc_id"].to_pylist(),
            similarity.shingle_sets(batch["text"].to_pylist()),
            strict=True,
        )
        records = [
            (doc_id, *fields)
            for doc_id, tokens in sets
            if len(tokens)
            for fields in _generate_signatures(tokens, similarity)
        ]
        if not records:
            continue
        doc_ids, signature_arrays, size_classes, spare_counts = zip(
            *sorted(records, key=itemgetter(0)), strict=True
        )
        signatures = np.concatenate(signature_arrays)
        record_indices = np.repeat(
            np.arange(len(records)), [len(array) for array in signature_arrays]
        )
        order, starts, lengths = _find_sorted_runs(signatures)
        weight = np.ones(len(signatures), np.int32)
        is_hot = lengths > _HOT_SIGNATURE_THRESHOLD
        weight[order[np.repeat(is_hot, lengths)]] = 0
        weight[np.minimum.reduceat(order, starts)[is_hot]] = lengths[is_hot]
        bucket = (
            np.where(weight, signatures, record_indices + doc_ids[0] % buckets)
            % buckets
        )

        entries = {
            "doc_id": np.array(doc_ids, np.int64)[record_indices],
            "size_class": np.array(size_classes, np.int8)[record_indices],
            "spare": np.array(spare_counts, np.int32)[record_indices],
            "signature": signatures,
            "weight": weight,
        }
        packed = _pack_entries(entries, bucket)
        yield packed.append_column(
            "batch", pa.array(np.full(packed.num_rows, doc_ids[0], np.int64))
        )


def _count_shared_signatures(bucket: pa.Table) -> pa.Table:
    """Return entries with a shared signature, adding its frequency (``holders``) and smallest document id (``hub``).

    Entries keep their input packing, so the row count never grows, however many documents are similar.
    Zero-weight entries add nothing to the frequency here, because they were not bucketed by signature.
    """
    entries = _unpack_entries(bucket, _POSTING_FIELDS)
    order, starts, lengths = _find_sorted_runs(entries["signature"])
    doc_freq = np.repeat(
        np.add.reduceat(entries["weight"][order], starts, dtype=np.int64), lengths
    )
    is_shared = doc_freq != 1
    hubs = np.repeat(np.minimum.reduceat(entries["doc_id"][order], starts), lengths)[
        is_shared
    ]
    indices = order[is_shared]
    shared = {name: values[indices] for name, values in entries.items()} | {
        "holders": doc_freq[is_shared],
        "hub": hubs,
    }
    # Only hot signatures are looked up again, so zero out the rest to make the shuffle data compress well.
    shared["signature"][shared["weight"] == 1] = 0

    row_indices = np.repeat(
        np.arange(bucket.num_rows), pc.list_value_length(bucket["doc_id"]).to_numpy()
    )
    packed = pa.table(_pack_entries(shared, row_indices[indices]))
    source_keys = bucket.select(["bucket", "batch"]).take(packed["bucket"])
    return packed.set_column(0, "bucket", source_keys["bucket"]).append_column(
        "batch", source_keys["batch"]
    )


def _count_edges(batch: pa.Table) -> pa.Table:
    """Aggregate the identical entries of a document batch into edges with a ``count``.

    Zero-weight entries inherit ``holders`` and ``hub`` from their signature's representative entry.
    """
    entries = _unpack_entries(batch, _COUNTED_POSTING_FIELDS)
    signature = entries.pop("signature")
    weight = entries.pop("weight")
    hot_signatures, first_indices = np.unique(signature[weight > 1], return_index=True)
    source = np.arange(len(weight))
    source[weight == 0] = np.flatnonzero(weight > 1)[
        first_indices[np.searchsorted(hot_signatures, signature[weight == 0])]
    ]
    entries |= {name: entries[name][source] for name in ("holders", "hub")}

    order = np.argsort(
        reduce(
            lambda acc, values: (acc + values.astype(np.uint64)) * _HASH_MULTIPLIER,
            entries.values(),
            0,
        )
    )
    starts = np.flatnonzero(
        np.any([_run_start_mask(values[order]) for values in entries.values()], axis=0)
    )
    edges = {name: values[order[starts]] for name, values in entries.items()}
    return pa.table(edges | {"count": np.diff(starts, append=len(order))})


def _select_strong_edges(edges: DataFrame) -> DataFrame:
    """Return the (``doc_id``, ``hub``) edges left after pruning each document's most frequent and weakest groups."""
    # Rank groups by frequency and then by hub, so that groups with the same hub can be counted together.
    frequency_window = Window.partitionBy(*_DOCUMENT_FIELDS).orderBy(
        F.desc("holders"), F.desc("hub")
    )
    strength_window = Window.partitionBy(*_DOCUMENT_FIELDS).orderBy("count", "hub")
    prune_limit = f"(spare div {_SPARE_PER_WEAK_GROUP})"
    return (
        edges.withColumn("groups", F.sum("count").over(frequency_window))
        .filter(f"groups > spare - 2 * {prune_limit} AND hub != doc_id")
        .groupBy(*_DOCUMENT_FIELDS, "hub")
        .agg(F.sum("count").alias("count"))
        .withColumn("groups", F.sum("count").over(strength_window))
        .filter(f"groups > {prune_limit}")
        .select("doc_id", "hub")
    )


def find_neighbourhoods(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``neighbourhood`` of each ``doc_id`` that may be similar to another document.

    ``texts`` needs ``doc_id`` and binary ``text`` columns. Its row order must be deterministic across task retries,
    as it is for a materialized table.
    """
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    buckets = max(
        4 * shuffle_partitions(texts.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    postings = map_batches(
        texts,
        partial(_bucket_signatures, similarity, buckets),
        _packed_schema(_POSTING_FIELDS),
    )
    counted_postings = map_groups(
        postings,
        "bucket",
        _count_shared_signatures,
        _packed_schema(_COUNTED_POSTING_FIELDS),
    )
    edges = map_groups(
        counted_postings,
        "batch",
        _count_edges,
        f"{_flat_schema(_EDGE_FIELDS)}, count bigint",
    )
    return connected_components(_select_strong_edges(edges)).toDF(
        "doc_id", "neighbourhood"
    )
