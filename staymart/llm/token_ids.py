"""Documents as token ids of a byte-level BPE vocabulary, cut into pieces that fit a sequence."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from staymart.llm.arrays import (
    chunk_slices,
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from staymart.llm.frames import broadcast_object, sanitize_text
from staymart.llm.pretokens import BatchCache, split_pretokens
from staymart.operators.sizes import ensure_parallelism

# The first bytes of all white space characters in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# The library keeps about a kilobyte for each text of a call.
PRETOKENS_PER_CALL = 10_000
# Each chunk of text pays for one pass over the memo, so chunks are larger here than elsewhere.
CHUNK_BYTES = 16 * 1024 * 1024


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise every document, add ``end_id``, and cut those that are longer than ``capacity``.

    Returns one row per piece, without the documents' other columns: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). Only a document's first piece can be shorter than the capacity. A null or empty text
    is the end id alone; repeated rows and null ids give their pieces like any other row.
    """
    encoder = broadcast_object(docs, Encoder(tokenizer_path))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                yield _build_piece_batch(
                    batch["doc_id"][chunk], ids, np.diff(offsets) + 1, capacity
                )

    texts = ensure_parallelism(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    return texts.mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = concat_ranges(0, counts)
    end = sizes[document] - (counts[document] - 1 - piece) * capacity
    length = np.minimum(end, capacity)
    pieces = {
        "doc_id": doc_ids.take(document),
        "piece": piece.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": to_binary(ids, lengths_to_offsets(length)),
    }
    return pa.record_batch(pieces)


class Encoder:
    """Gives the ids that the tokenizers library gives, but hands it each distinct word only once.

    Texts are cut only where the byte-level pre-tokenizer always cuts: before the last space or line
    feed in front of a word, and between an ASCII letter and punctuation. Any other kind of
    tokenizer is handed whole texts.
    """

    def __init__(self, tokenizer_path: str):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        parsed = json.loads(self.definition)
        added = [token["content"] for token in parsed["added_tokens"]]
        self.wordwise = _splits_by_word(parsed)
        # White space before an added token is not the start of a word.
        self.starts_word = ~_byte_mask(
            WHITESPACE_LEAD_BYTES + bytes(token.encode()[0] for token in added)
        )
        self.ends_word = _byte_mask(
            bytes(set(b".,;:!?") - set("".join(added).encode()))
        )
        self.memo = BatchCache()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task has one core; the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts, without special tokens added, and their offsets."""
        if not self.wordwise:
            return from_lists(self._library_ids(texts))
        data, bounds = from_binary(texts)
        distinct, occurrences, offsets = split_pretokens(
            data, bounds, self._cuts(data, bounds)
        )
        ids, starts = from_lists(
            self.memo.apply(self._library_ids, distinct).take(occurrences)
        )
        return ids, starts[offsets]

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        before_word = np.append(self.starts_word[data], False)
        before_word[bounds] = False
        cuts = ((data == ord(" ")) | (data == ord("\n"))) & before_word[1:]
        after_letter = (np.roll(data, 1) | 0x20) - np.uint8(ord("a")) < 26
        return cuts | (after_letter & self.ends_word[data])

    def _library_ids(self, texts: pa.Array) -> pa.Array:
        texts, ids = texts.cast(pa.string()), []
        for start in range(0, len(texts), PRETOKENS_PER_CALL):
            some = texts[start : start + PRETOKENS_PER_CALL].to_pylist()
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            ids += [encoding.ids for encoding in encoded]
        return pa.array(ids, pa.list_(pa.uint32()))


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _splits_by_word(definition: dict) -> bool:
    """Whether a tokenizer treats each word alike, whatever stands around it."""
    splitter = definition["pre_tokenizer"] or {}
    plain_tokens = all(
        token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and plain_tokens
    )
