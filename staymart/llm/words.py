"""Vectorised word splitting and hashing that avoids allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from staymart.llm.arrays import from_binary, mix64, lengths_to_offsets, concat_ranges

GAP, LETTER, MARK = 0, 1, 2


def _byte_classes(punctuation: int) -> bytes:
    classes = bytearray([LETTER]) * 256
    for characters, class_id in (
        (string.whitespace, GAP),
        (string.punctuation, punctuation),
    ):
        for byte in characters.encode():
            classes[byte] = class_id
    return bytes(classes)


# Byte class tables for each split mode. A word is a maximal run of bytes of one non-GAP class.
SPLIT_ON_WHITESPACE = _byte_classes(punctuation=LETTER)
DROP_PUNCTUATION = _byte_classes(punctuation=GAP)
ISOLATE_PUNCTUATION = _byte_classes(punctuation=MARK)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def word_hashes(texts: pa.Array, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and per-text offsets."""
    values, bounds = from_binary(texts)
    data = values.tobytes().lower()
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    split_mask = np.ones(len(class_ids) + 1, bool)
    split_mask[1:-1] = class_ids[1:] != class_ids[:-1]
    split_mask[bounds] = True
    splits = np.flatnonzero(split_mask)
    word_idx = np.flatnonzero(class_ids[splits[:-1]])
    starts = splits[word_idx]
    return _hash_spans(data, starts, splits[word_idx + 1] - starts), np.searchsorted(
        starts, bounds
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span by reading it in 8-byte lanes."""
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    def hash_lane(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(lanes[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])

    hashes = hash_lane(starts, lengths) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) // 8
    idx = np.repeat(long_spans, n_extra_lanes)
    offset = 8 * concat_ranges(1, n_extra_lanes)
    tail_hashes = mix64(
        hash_lane(starts[idx] + offset, lengths[idx] - offset) + offset.view(np.uint64)
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_extra_lanes)[:-1]
    )
    return mix64(hashes)
