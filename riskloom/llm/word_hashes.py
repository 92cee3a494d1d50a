"""Vectorized word hashing over batches of texts, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from riskloom.llm.batches import lengths_to_offsets

# Chunks are sized so that the working arrays stay in the CPU cache.
_CHUNK_BYTES = 256 * 1024
# Words up to this length are hashed in vectorized 8-byte blocks. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunk_texts(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Group texts into chunks sized for ``hash_words``, preserving order. Nulls are treated as empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1]) + 1
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's start offset into it, plus a final end offset.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    buffer = b" ".join([b"", *texts, b" " * 8]).lower()
    byte_values = np.frombuffer(buffer, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    lengths = ends - starts
    hashes = _mix64(lengths.astype(np.uint64))
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        block = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = _mix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > offset + 8)
    spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxh3_64_intdigest(buffer[start:end]) for start, end in spans), np.uint64
    )
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
