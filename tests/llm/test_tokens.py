"""Tests that the BPE automaton's token IDs, decoded text and counts match the tokenizers library."""

import hashlib
import itertools
import json
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.automaton import TokenAutomaton
from riskloom.llm.bpe import decode, encode
from riskloom.llm.pretokens import expand_sequences
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabulary import WORD_BPE_FILENAME, load_tokenizer, tokenizer_path
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    make_document_rows,
    documents,
    read_table_rows,
    write_corpus,
)

BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    " ",
    "\n",
    " ",
    "<|endoftext|>",
    "<|",
    "</w>",
    "İ",
    "Σ",
    "é",
    "²",
    "7",
    "aa",
]


@pytest.fixture(scope="module", params=[WORD_BPE_FILENAME, BYTE_BPE])
def agrees(request):
    path = tokenizer_path(request.param)
    reference_tokenizer, (splitter, codec) = Tokenizer.from_file(path), load_tokenizer(
        path
    )

    def assert_matches_reference(texts):
        words, sequences = splitter.split(
            pa.array(["skipped", *texts], pa.string())[1:]
        )
        token_ids = expand_sequences(sequences, codec.encode(words))
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert token_ids.to_pylist() == expected
        decoded = [
            text_bytes.decode() for text_bytes in codec.decode(token_ids).to_pylist()
        ]
        assert decoded == reference_tokenizer.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(agrees, texts):
    agrees(texts)


def test_encoding_matches_reference_for_unicode_and_long_runs(agrees):
    code_points = itertools.chain(range(0x2100), range(0xE000, sys.maxunicode, 997))
    agrees(
        [f"{chr(code)} A{chr(code)}b .{chr(code)}1'{chr(code)}" for code in code_points]
    )
    agrees(
        [
            fragment * repeats
            for fragment in ("a", "!", "ha", "😂", "-=")
            for repeats in (*range(1, 40), 3000)
        ]
    )


def test_automaton_accepts_exactly_the_canonical_bpe_encodings():
    rng = random.Random(3)
    token_bytes = {byte: (byte,) for byte in range(256)}
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(
            [97, 98, *range(256, len(token_bytes))][: 4 + len(merges) // 3], k=2
        )
        if token_bytes[left] + token_bytes[right] not in token_bytes.values():
            merges.append((left, right, len(token_bytes)))
            token_bytes[len(token_bytes)] = token_bytes[left] + token_bytes[right]

    def apply_merges(symbols):
        tokens = list(symbols)
        for left, right, merged_token in merges:
            for position in range(len(tokens)):
                if tokens[position : position + 2] == [left, right]:
                    tokens[position : position + 2] = [merged_token]
        return tokens

    automaton = TokenAutomaton.compile(token_bytes, merges)
    words = [
        "".join(letters)
        for size in range(1, 11)
        for letters in itertools.product("ab", repeat=size)
    ]
    assert automaton.encode(pa.array(words)).to_pylist() == [
        apply_merges(word.encode()) for word in words
    ]
    reachable_tokens = [
        token
        for token in (97, 98, *range(256, len(token_bytes)))
        if apply_merges(token_bytes[token]) == [token]
    ]
    pairs = list(itertools.product(reachable_tokens, repeat=2))
    accepted = automaton.allows(*np.array(pairs).T).tolist()
    assert accepted == [
        apply_merges(token_bytes[first] + token_bytes[second]) == [first, second]
        for first, second in pairs
    ]


def test_query_checksums_and_counts_match_reference(spark, data, tmp_path):
    rows = read_table_rows(data, "documents", "doc_id", "text") + EDGE_CASE_ROWS
    data_dir = write_corpus(spark, tmp_path, documents=make_document_rows(rows))
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected_checksums = []
    expected_counts = []
    for doc_id, text in rows:
        token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected_checksums.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append(
            (doc_id, len((text or "").encode()), len(token_ids), len(token_ids) > 2048)
        )
    assert to_row_multiset(queries.bpe_round_trip(spark, data_dir)) == to_row_multiset(
        expected_checksums
    )
    assert to_row_multiset(queries.token_counts(spark, data_dir)) == to_row_multiset(
        expected_counts
    )


@pytest.mark.parametrize("common", [0, 200])
def test_token_counts_are_independent_of_pretoken_broadcast_size(
    spark, no_broadcasts, common
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    counts_df = count_tokens(docs_df, tokenizer_path(), common).select(
        "doc_id", "n_tokens"
    )
    assert to_row_multiset(counts_df) == to_row_multiset(
        encode(docs_df, tokenizer_path()).select("doc_id", "n_tokens")
    )


def test_byte_level_bpe_round_trip_is_lossless(spark):
    path = tokenizer_path(BYTE_BPE)
    decoded_df = decode(encode(documents(spark, EDGE_CASE_ROWS), path), path)
    assert to_row_multiset(decoded_df) == to_row_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_skips_invalid_token_ids(spark):
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, [127])]
    decoded_df = decode(
        create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>"),
        tokenizer_path(BYTE_BPE),
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "",
        3: "ab",
        4: "\N{REPLACEMENT CHARACTER}",
    }


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "pieces.json").write_text(
        json.dumps({"model": {"type": "WordPiece"}, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_tokenizer(tokenizer_path("pieces.json", str(tmp_path)))
