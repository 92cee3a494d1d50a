"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

import functools
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from riskloom.llm.automaton import WORD_END, TokenAutomaton
from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.pretokens import PreTokenizer, byte_alphabet

WORD_BPE_FILENAME = "word_bpe_49k.json"
_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(
    filename: str = WORD_BPE_FILENAME, directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: $TOKENIZER_DIR). Only the driver reads it."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


@dataclass(frozen=True)
class Codec:
    """Encodes pre-tokens to token ids and decodes ids to text. ``labels`` holds the decoded bytes of each token."""

    automaton: TokenAutomaton
    specials: dict[str, int]
    labels: pa.BinaryArray
    separator: bytes

    def broadcast(self, spark: SparkSession) -> Callable[[], "Codec"]:
        """Broadcast the lookup tables as plain arrays and return a function that rebuilds the codec in a task."""
        tables = spark.sparkContext.broadcast(
            (vars(self.automaton), self.specials, self.labels, self.separator)
        )
        return lambda: Codec(TokenAutomaton(**tables.value[0]), *tables.value[1:])

    def encode(self, pretokens: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        token_ids = self.automaton.encode(pretokens)
        special_indices = pc.index_in(
            pretokens, pa.array(list(self.specials), pa.string())
        )
        if special_indices.null_count == len(pretokens):
            return token_ids
        special_ids = pa.array(
            [[token_id] for token_id in self.specials.values()], token_ids.type
        )
        take_indices = pc.coalesce(
            pc.add(special_indices, len(pretokens)), pa.array(np.arange(len(pretokens)))
        )
        return pa.concat_arrays([token_ids, special_ids]).take(take_indices)

    def decode(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each sequence of token ids to bytes, skipping nulls and unknown ids."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        is_valid = (ids >= 0) & (ids < len(self.labels))
        if not is_valid.all():
            ids = ids[is_valid]
            offsets = lengths_to_offsets(is_valid)[offsets]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.labels.take(ids)), self.separator
        )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or "ByteLevel" not in {
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    }:
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    if (
        model.get("dropout")
        or model.get("continuing_subword_prefix")
        or model.get("ignore_merges")
    ):
        raise ValueError(
            "Dropout, subword prefixes and ignore_merges are not supported."
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("Only the byte-level decoder, or none, is supported.")
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in _MATCHING_OPTIONS
    ):
        raise ValueError("Added tokens must match literally.")


@functools.cache
def load_tokenizer(path: str) -> tuple[PreTokenizer, Codec]:
    """Read a tokenizer file and compile its merges. The tables take about 40 MB for 50,000 tokens."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_config(config)
    vocabulary = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix")
    alphabet = byte_alphabet()
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    def to_bytes(token: str) -> bytes:
        return token.translate(alphabet).encode("latin-1")

    def to_symbols(token: str) -> list[int]:
        if not (suffix and token.endswith(suffix) and token != suffix):
            return list(to_bytes(token))
        *leading_bytes, last_byte = to_bytes(token.removesuffix(suffix))
        return [*leading_bytes, last_byte + WORD_END]

    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    automaton = TokenAutomaton.compile(
        {
            token_id: to_symbols(token)
            for token, token_id in vocabulary.items()
            if token not in special_tokens
        },
        [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merge_pairs
        ],
    )

    # Without a decoder, the format decodes to space-separated token strings.
    decoded_tokens = [b""] * (max((vocabulary | special_tokens).values()) + 1)
    for token, token_id in (vocabulary | special_tokens).items():
        decoded_tokens[token_id] = (
            to_bytes(token)
            if config["decoder"] and token not in special_tokens
            else token.encode()
        )
    return PreTokenizer(config), Codec(
        automaton,
        special_tokens,
        pa.array(decoded_tokens),
        b"" if config["decoder"] else b" ",
    )
