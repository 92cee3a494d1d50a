"""Pre-tokenization: split text into the words, digits and punctuation runs within which BPE merges are applied."""

import json
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.batches import lengths_to_offsets

# Normalizer and pre-tokenizer configs of tokenizers that lowercase text and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def byte_alphabet() -> dict[int, int]:
    """Map each code point of a byte-level vocabulary to the byte it encodes. Printable bytes map to themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )


def _compile_latin_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile the word-splitting regex for Latin script and a regex that matches any other character.

    These characters are unchanged by normalization and stable across recent Unicode versions, so Python splits them
    exactly as the tokenizers library does, but ten times faster.
    """
    latin = [
        chr(code)
        for code in (*range(0x21, 0x7F), *range(0xA1, 0x180), *range(0x2010, 0x2028))
    ]
    latin = [char for char in latin if len(char.lower()) == 1]
    letters, digits = (
        "".join(char for char in latin if unicodedata.category(char)[0] == kind)
        for kind in "LN"
    )
    split_pattern = (
        f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{letters}{digits}]+"
    )
    return re.compile(split_pattern), re.compile(f"[^{re.escape(''.join(latin))}]")


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the distinct ``words`` and, for each text, a sequence of indices into them."""

    words: pa.StringArray
    sequences: pa.ListArray


def expand_sequences(sequences: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``sequences`` with the elements of the corresponding list in ``parts``."""
    gathered = parts.take(sequences.flatten())
    offsets = lengths_to_offsets(pc.list_value_length(sequences).to_numpy())
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.flatten())


class PreTokenizer:
    """Normalizes and splits text according to a tokenizer config. Each special token becomes a separate pre-token."""

    def __init__(self, config: dict):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(
            json.dumps({**config, "added_tokens": [], "model": empty_model})
        )
        self._alphabet = byte_alphabet()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._latin_words, self._not_latin = _compile_latin_patterns()
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splits = config["pre_tokenizer"].get("pretokenizers")
        specials_lack_spaces = all(token.split() == [token] for token in special_tokens)
        self._drops_white_space = specials_lack_spaces and (normalizers, splits) == (
            _WORD_NORMALIZERS,
            _WORD_SPLITS,
        )

    def _split(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                words.append(part)
            elif part:
                normalizer = self._rules.normalizer
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                pieces = self._rules.pre_tokenizer.pre_tokenize_str(normalized)
                words += [
                    piece.translate(self._alphabet).encode("latin-1").decode()
                    for piece, _ in pieces
                ]
        return words

    def split(self, texts: pa.StringArray) -> Pretokens:
        """Pre-tokenize a batch. If whitespace is dropped, each distinct whitespace-delimited chunk is split once."""
        if self._drops_white_space:
            chunks = pc.ascii_split_whitespace(texts)
            encoded_chunks = chunks.flatten().dictionary_encode()
            split_latin = self._latin_words.findall
            find_non_latin = self._not_latin.search
            find_special = self._specials.search
            parts = [
                (
                    self._split(chunk)
                    if find_non_latin(chunk) or find_special(chunk)
                    else split_latin(chunk.lower())
                )
                for chunk in encoded_chunks.dictionary.to_numpy(zero_copy_only=False)
            ]
            sequences = pa.ListArray.from_arrays(chunks.offsets, encoded_chunks.indices)
        else:
            parts = [self._split(text) for text in texts.to_pylist()]
            sequences = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1), np.arange(len(texts))
            )
        parts = pa.array(parts, pa.list_(pa.string()))
        words = parts.flatten().dictionary_encode()
        word_indices = pa.ListArray.from_arrays(parts.offsets, words.indices)
        return Pretokens(words.dictionary, expand_sequences(sequences, word_indices))
