"""Encode documents to token ids and decode them, without a shuffle.

The automaton is compiled once and broadcast. Its size depends only on the vocabulary.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches, slice_batches, sanitize_text
from riskloom.llm.pretokens import expand_sequences
from riskloom.llm.vocabulary import load_tokenizer

# Pre-tokenization and encoding use about 30 times the input size in memory.
_TEXT_BYTES = 1024 * 1024


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    offsets = ids.offsets.to_numpy() * 4
    values = ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def encode(
    docs: DataFrame, tokenizer_path: str, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text with a tokenizer file, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Token ids are an array or, if ``packed``, binary little-endian uint32 values. Setting ``decoded`` adds a column
    of that name with the output of ``decode``. No extra tokens are added, and special tokens in the text map to their
    ids. Null text is treated as empty and has no tokens. Rows are independent, so ``doc_id`` may be null or duplicated.
    """
    pretokenizer, codec = load_tokenizer(tokenizer_path)
    get_codec = codec.broadcast(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _TEXT_BYTES):
            words, sequences = pretokenizer.split(batch["text"])
            ids = expand_sequences(sequences, get_codec().encode(words))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": _pack_token_ids(ids) if packed else ids,
            }
            yield pa.record_batch(
                columns | {"decoded": get_codec().decode(ids)} if decoded else columns
            )

    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text("text"))
    if decoded:
        return _cast_decoded_to_string(
            map_batches(texts, encode_batches, f"{schema}, decoded binary")
        )
    return map_batches(texts, encode_batches, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` array, returning ``doc_id`` and the ``decoded`` text with special tokens kept.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = load_tokenizer(tokenizer_path)[1].broadcast(encoded.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": get_codec().decode(batch["token_ids"]),
                }
            )

    ids = encoded.select(F.col("doc_id").cast("bigint"), "token_ids")
    return _cast_decoded_to_string(
        map_batches(ids, decode_batches, "doc_id bigint, decoded binary")
    )
