"""Count SentencePiece BPE tokens using vectorised, rank-ordered merges.

The distinct pre-tokens in a batch are concatenated into one symbol array. Each iteration merges
the lowest-ranked pair of every pre-token at once. When no mergeable pairs are left, the remaining
symbols are the tokens. The SentencePiece library is only used to load and validate the model.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct
from sentencepiece import SentencePieceProcessor

from staymart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from staymart.llm.frames import (
    map_texts,
    broadcast_object,
    sanitize_text,
    with_struct_fields,
)
from staymart.llm.pretokens import BatchCache, split_pretokens
from staymart.operators.sizes import ensure_parallelism

SPACE_MARK = "▁"
NO_PAIR = np.iinfo(np.int32).max

# Validation texts whose token counts differ under an unsupported model type or normalisation.
PROBE_TEXTS = [
    "",
    "  Two  spaces,\ttabs\r\nand ＷＩＤＥ ﬁgures ½ ",
    "unbelievably antidisestablishmentarian <s> </s> <unk> 12345 \U000f0000",
    " " * 75 + "indented",
]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    No special tokens are added, and any in the input are treated as plain text. Null or empty text
    has zero bytes and tokens. Rows are counted independently without truncation, so duplicates,
    null ids and other columns pass through; existing output columns are overwritten. The model file
    is only needed on the driver, and must be BPE with byte fallback and no normalisation.
    """
    counter = broadcast_object(docs, TokenCounter(model_path))
    n_tokens = map_texts(
        lambda texts: pa.array(counter.value.count(texts)), "long", sanitize_text()
    )
    result = struct(
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
    )
    return with_struct_fields(ensure_parallelism(docs), result)


class MergeTable:
    """BPE lookup arrays mapping characters to symbols, and pairs to their rank and merged symbol.

    Out-of-vocabulary characters map to one of four byte-fallback symbols, by UTF-8 length.
    """

    def __init__(self, pieces: dict[str, float]):
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        _, ranks, rank_counts = np.unique(
            -np.array([*pieces.values()]), return_inverse=True, return_counts=True
        )
        self.tied = rank_counts > 1
        self.width = len(ids) + 4
        self.lengths = np.array([*map(len, pieces), 1, 1, 1, 1])
        self.tokens = np.array([1] * len(ids) + [1, 2, 3, 4])
        characters = sorted(
            (ord(piece), ids[piece]) for piece in ids if len(piece) == 1
        )
        self.characters, self.symbols = np.array(
            [*characters, (sys.maxunicode + 1, 0)]
        ).T
        pairs = sorted(
            (
                ids[piece[:pos]] * self.width + ids[piece[pos:]],
                ranks[piece_id],
                piece_id,
            )
            for piece, piece_id in ids.items()
            for pos in range(1, len(piece))
            if piece[:pos] in ids and piece[pos:] in ids
        )
        self.pairs, ranks, merged = np.array(
            [*pairs, (self.width**2, NO_PAIR, 0)]
        ).T.copy()
        self.ranks = ranks.astype(np.int32)
        self.merged = merged.astype(np.int32)

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol id and text index of every character."""
        utf32 = from_binary(texts)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32, "<u4")
        idx = np.searchsorted(self.characters, code_points)
        fallback = (
            self.width
            - 4
            + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        )
        symbols = np.where(
            self.characters[idx] == code_points, self.symbols[idx], fallback
        )
        offsets = lengths_to_offsets(
            np.asarray(pc.utf8_length(texts.cast(pa.string())))
        )
        return symbols.astype(np.int32), offsets_to_row_indices(offsets).astype(
            np.int32
        )

    def merge(
        self, symbols: np.ndarray, seq_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges and return the final symbols with their sequence ids."""
        rank = self._ranks(symbols, seq_ids, np.arange(len(symbols)))
        completed = [(symbols[:0], seq_ids[:0])]
        while len(symbols):
            offsets = run_offsets(seq_ids)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, offsets[:-1]), np.diff(offsets)
            )
            active = min_rank != NO_PAIR
            completed.append((symbols[~active], seq_ids[~active]))
            idx = self._from_the_left(
                np.flatnonzero(active & (rank == min_rank)), rank, seq_ids
            )
            symbols[idx] = self.merged[self._find(symbols[idx], symbols[idx + 1])]
            active[idx + 1] = False
            rank[idx] = -1
            symbols = symbols[active]
            seq_ids = seq_ids[active]
            rank = rank[active]
            stale = rank < 0
            stale[:-1] |= rank[1:] < 0
            idx = np.flatnonzero(stale)
            rank[idx] = self._ranks(symbols, seq_ids, idx)
        return tuple(map(np.concatenate, zip(*completed)))

    def _from_the_left(
        self, idx: np.ndarray, rank: np.ndarray, seq_ids: np.ndarray
    ) -> np.ndarray:
        """Select the lowest-ranked pair positions that a left-to-right pass would merge.

        Of overlapping pairs, every other one is selected. When pieces share a rank, a merge can
        create a pair that takes priority over the next, so only the first per sequence is selected.
        """
        ordinals = np.arange(len(idx))
        pos_in_run = concat_ranges(0, np.diff(run_offsets(idx - ordinals)))
        pos_in_seq = concat_ranges(0, np.diff(run_offsets(seq_ids[idx])))
        return idx[np.where(self.tied[rank[idx]], pos_in_seq == 0, pos_in_run % 2 == 0)]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self.width + right
        idx = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[idx] == pair_keys, idx, -1)

    def _ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        has_next = (next_idx > idx) & (seq_ids[idx] == seq_ids[next_idx])
        return np.where(
            has_next, self.ranks[self._find(symbols[idx], symbols[next_idx])], NO_PAIR
        )


class TokenCounter:
    """Batch token counter whose state is limited to the vocabulary and a bounded cache."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_token_checks)
        }
        self.table = MergeTable(pieces)
        # A token can only span two adjacent bytes if they occur together in a vocabulary piece or
        # belong to the same character. All other positions are safe split points.
        self.apart = np.ones((256, 256), bool)
        self.apart[:, 0x80:0xC0] = False
        for piece in map(str.encode, pieces):
            self.apart[list(piece[:-1]), list(piece[1:])] = False
        # Long runs of spaces form equal-length tokens from the left, so split them at that stride.
        run, _ = self.table.merge(
            *self.table.spell(pa.array([" " * 4 * max(map(len, pieces))]))
        )
        self.stride = int(self.table.lengths[run[0]])
        self.memo = BatchCache()
        if self.count(pa.array(PROBE_TEXTS)).tolist() != [
            *map(len, model.encode(PROBE_TEXTS))
        ]:
            raise ValueError(f"{model_path} is not plain BPE with byte fallback")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalised = pc.replace_substring(texts, SPACE_MARK, " ")
        data, bounds = from_binary(pc.binary_replace_slice(normalised, 0, 0, " "))
        distinct, inverse, offsets = split_pretokens(
            data, bounds, self._cuts(data, bounds)
        )
        counts = np.asarray(self.memo.apply(self._count_pretokens, distinct))
        return row_sums(counts[inverse], offsets) * (np.diff(bounds) > 1)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        split_mask = self.apart.ravel()[byte_pairs]
        byte_pairs[bounds[:-1]] = 0
        space_idx = np.flatnonzero(byte_pairs == int.from_bytes(b"  "))
        lengths = np.diff(run_offsets(space_idx - np.arange(len(space_idx))))
        pos = concat_ranges(1, lengths)
        aligned = pos % self.stride == 0
        split_mask[
            space_idx[aligned & (np.repeat(lengths, lengths) - pos > 2 * self.stride)]
        ] = True
        return split_mask

    def _count_pretokens(self, pretokens: pa.Array) -> pa.Array:
        symbols, seq_ids = self.table.merge(*self.table.spell(pretokens))
        counts = np.bincount(seq_ids, self.table.tokens[symbols], len(pretokens))
        return pa.array(counts.astype(np.int64))
