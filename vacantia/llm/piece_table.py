"""A SentencePiece vocabulary represented as a lookup table for joins."""

import bisect
import functools
import itertools
import math
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece

_SPACE_MARK = "▁"
_TABLE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float64(),
        "place": pa.int32(),
        "seam": pa.int32(),
        "low": pa.int32(),
        "high": pa.int32(),
    }
)
_PROBE_TEXT = " ﬁ  Ａ\t"


def _find_last_merge(piece: str, ranks: dict[str, int]) -> tuple[str, str, int] | None:
    """Run BPE on a piece and return the final merge's two parts and the maximum rank applied.

    Return None for a single character or a piece that is unreachable by merging.
    """
    symbols, max_rank = list(piece), -1
    while len(symbols) > 2:
        pairs = enumerate(itertools.pairwise(symbols))
        rank, index = min(
            (ranks.get(a + b, math.inf), index) for index, (a, b) in pairs
        )
        if rank == math.inf:
            return None
        max_rank = max(max_rank, rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return (*symbols, max(max_rank, ranks[piece])) if len(symbols) == 2 else None


def _build_merge_rules(ranks: dict[str, int]) -> dict[str, dict[str, int]]:
    """Compute the sort index (``place``) and merge conditions of characters and reachable pieces.

    ``seam`` is the split offset between a piece's two parts. BPE produces the piece at the end of a
    text if and only if the prefix up to that offset, merged on its own, ends in the left part or in
    a piece that absorbs the left part too late to pre-empt this merge. Each symbol sorts directly
    before its leftward extensions, latest merge first, so the valid final symbols occupy the
    contiguous index range from ``low`` to ``high``.
    """
    merges = {
        piece: merge for piece in ranks if (merge := _find_last_merge(piece, ranks))
    }

    def max_pending_ranks(piece: str) -> tuple[int, int]:
        """Return the maximum rank applied while each part awaits merging. Leftmost wins ties."""
        *parts, _ = merges[piece]
        left, right = (merges[part][2] if part in merges else -1 for part in parts)
        rank = ranks[piece]
        return (max(rank, right), rank) if left <= right else (rank, max(rank, left))

    @functools.cache
    def sort_key(symbol: str) -> tuple:
        """Build a sort key from the merges that extend a symbol's last character leftwards."""
        if symbol not in merges:
            return (symbol,)
        left, right, _ = merges[symbol]
        return (*sort_key(right), -max_pending_ranks(symbol)[1], left)

    symbols = sorted({*"".join(ranks), *merges}, key=sort_key)
    rules = {symbol: {"place": index} for index, symbol in enumerate(symbols)}
    for piece, (left, _, _) in merges.items():
        stop = bisect.bisect_left(
            symbols, (*sort_key(left), -max_pending_ranks(piece)[0]), key=sort_key
        )
        rules[piece] |= {
            "seam": len(left),
            "low": rules[left]["place"],
            "high": stop - 1,
        }
    return rules


@dataclass(frozen=True)
class Vocabulary:
    """A mapping of pieces (with literal spaces) to (id, score), plus the 256 byte-fallback ids.

    If ``merges`` is true, the scores define the merge order of a BPE model. Otherwise they are the
    log-probabilities of a unigram model.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    merges: bool

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a lossless model: one with byte fallback and no normalisation but a space prefix."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARK
        )
        if not (preserves_text and all(map(model.is_byte, byte_ids))):
            raise ValueError(
                f"{model_file} normalises texts or cannot fall back on bytes"
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(token_id).replace(_SPACE_MARK, " "): (
                token_id,
                model.get_score(token_id),
            )
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        }
        return cls(
            pieces, byte_ids, all(score.is_integer() for _, score in pieces.values())
        )

    def table(self) -> pa.Table:
        """Return one row per usable piece, including its merge conditions for a BPE model.

        For BPE, characters that occur only inside pieces also get a row, with null ``id`` and
        ``score``.
        """
        rules = {piece: {} for piece in self.pieces}
        if self.merges:
            scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
            rank_by_score = {score: rank for rank, score in enumerate(scores)}
            ranks = {
                piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
            }
            rules = _build_merge_rules(ranks)
        rows = [
            dict(zip(("id", "score"), self.pieces.get(piece, ())), piece=piece, **rule)
            for piece, rule in rules.items()
        ]
        return pa.Table.from_pylist(rows, _TABLE_SCHEMA)

    def spellings(self) -> pa.Array:
        """Return each token's bytes, indexed by id. Control ids map to empty bytes."""
        id_to_bytes = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        return pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
