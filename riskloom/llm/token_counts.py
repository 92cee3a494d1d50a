"""Count tokens per document without materializing token ids.

BPE never merges across pre-tokens, so a document's token count is the sum of frequency times piece count over its
distinct pre-tokens. Each distinct pre-token therefore only needs to be encoded once per corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slice_batches, sanitize_text
from riskloom.llm.keys import repeat_rows
from riskloom.llm.pretokens import PreTokenizer
from riskloom.llm.vocabulary import load_tokenizer
from riskloom.workspace import materialize

# Row count and length limits for the broadcast table of common pre-tokens.
MAX_COMMON_PRETOKENS = 250_000
_MAX_COMMON_PRETOKEN_BYTES = 48


def _batch_frequencies(
    splitter: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        pretokens, sequences = splitter.split(batch["text"])
        frequencies = np.bincount(
            sequences.flatten().to_numpy(), minlength=len(pretokens)
        )
        yield pa.record_batch({"pretoken": pretokens, "frequency": frequencies})


def _document_frequencies(
    splitter: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        pretokens, sequences = splitter.split(batch["text"])
        packed_keys = (
            sequences.value_parent_indices().to_numpy() << 32
            | sequences.flatten().to_numpy()
        )
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        offsets = np.searchsorted(packed_keys >> 32, np.arange(batch.num_rows + 1))
        yield (
            batch.drop_columns("text")
            .append_column(
                "pretokens",
                pa.ListArray.from_arrays(
                    offsets, pretokens.take(packed_keys & 0xFFFFFFFF)
                ),
            )
            .append_column(
                "frequencies",
                pa.ListArray.from_arrays(offsets, pa.array(frequencies, pa.int32())),
            )
        )


def count_pretoken_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus ``frequency`` and its number of BPE ``pieces``."""
    splitter, codec = load_tokenizer(tokenizer_path)
    get_codec = codec.broadcast(docs.sparkSession)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.append_column(
                "pieces", get_codec().encode(batch["pretoken"]).value_lengths()
            )

    return (
        docs.select(sanitize_text("text"))
        .mapInArrow(
            partial(_batch_frequencies, splitter), "pretoken string, frequency bigint"
        )
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(count_pieces, "pretoken string, frequency bigint, pieces int")
    )


def _select_common_pretokens(piece_counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short pre-tokens, using a histogram cutoff to avoid a sort."""
    short_pretokens = piece_counts.filter(
        F.octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_BYTES
    )
    frequency_bucket = F.floor(8 * F.log2("frequency"))
    cumulative_count = 0
    for bucket, count in sorted(
        short_pretokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) > limit:
            return short_pretokens.filter(frequency_bucket > bucket)
    return short_pretokens


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_common_pretokens: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size) and ``n_tokens`` (number of ids from ``encode``) for each row.

    Common pre-tokens are broadcast-joined and aggregated map-side. Only rare ones are shuffled, so frequent words
    do not become hot keys. Null text is treated as empty and has no tokens. Ids may be null or duplicated.
    """
    piece_counts = materialize(
        count_pretoken_pieces(docs, tokenizer_path), "pretoken-pieces"
    )
    common_pieces = F.broadcast(
        _select_common_pretokens(piece_counts, max_common_pretokens).select(
            "pretoken", "pieces"
        )
    )
    doc_keys = ["doc_id", "content", "n_bytes"]
    frequencies = (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text("text"))
        .selectExpr(
            "doc_id",
            "xxhash64(text) AS content",
            "bigint(octet_length(text)) AS n_bytes",
            "text",
        )
        .mapInArrow(
            partial(_document_frequencies, load_tokenizer(tokenizer_path)[0]),
            "doc_id bigint, content bigint, n_bytes bigint, pretokens array<string>, frequencies array<int>",
        )
        .select(
            *doc_keys,
            "frequencies",
            F.posexplode_outer("pretokens").alias("position", "pretoken"),
        )
        .selectExpr(
            *doc_keys,
            "pretoken",
            "position",
            "bigint(frequencies[position]) AS frequency",
        )
    )
    # Aggregate each document's common pre-tokens into one row, and keep a separate row per rare pre-token.
    partial_counts = (
        frequencies.join(common_pieces, "pretoken", "left")
        .groupBy(*doc_keys, F.when(F.isnull("pieces"), F.col("pretoken")).alias("rare"))
        .agg(
            F.sum("frequency").alias("frequency"),
            F.expr("sum(frequency * pieces) AS counted"),
            F.expr("count_if(zeroifnull(position) = 0) AS copies"),
        )
    )
    # Rows without a rare pre-token have a null join key and never match. Salt them to avoid partition skew.
    salted = partial_counts.withColumn(
        "salt", F.expr("if(rare IS NULL, hash(doc_id, content), hash(rare))")
    )
    rare_pieces = piece_counts.selectExpr(
        "pretoken AS rare", "hash(pretoken) AS salt", "pieces"
    )
    totals = (
        salted.join(rare_pieces, ["salt", "rare"], "left")
        .groupBy(*doc_keys)
        .agg(
            F.expr("sum(coalesce(counted, frequency * pieces, 0)) AS tokens"),
            F.sum("copies").alias("copies"),
        )
    )
    return repeat_rows(
        totals.selectExpr(
            "doc_id", "n_bytes", "tokens DIV copies AS n_tokens", "copies"
        ),
        "copies",
    )
