"""Incremental Viterbi search over a SentencePiece vocabulary (Kudo, 2018).

The best segmentation of a prefix does not depend on the rest of the word, so words with a common
prefix share its search states. The tries in ``token_counts`` and ``piece_coding`` rely on this.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.words import from_raw_bytes, to_raw_bytes

# Best segmentation of a prefix: (forward score, last piece, token count).
State = tuple[float, str, int]
INITIAL_STATE: State = (0.0, "", 0)
ID_TYPE = np.dtype("<i4")

SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_NEG_INF = -math.inf
_MAX_CACHED_PAIRS = 500_000


class Lattice:
    """A SentencePiece model's pieces and their unigram scores, with space markers replaced by spaces.

    Unigram model scores are used directly. BPE models only have merge ranks, which are converted to
    log probabilities using Zipf's law. Two BPE pieces may be adjacent only if BPE would not merge
    across their boundary (Berglund and van der Merwe, 2023), so for both model types the best path
    matches the model's own encoding.
    """

    def __init__(self, model: bytes) -> None:
        self.model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }
        # Text can be split between two bytes only if they are never adjacent within a piece or a UTF-8 character.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in piece_ids for pair in pairwise(piece.encode())
        }:
            self._can_cut[byte_pair] = False
        self._ids = {
            piece: _pack_ids([piece_id]) for piece, piece_id in piece_ids.items()
        }
        self._scores = raw_scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in piece_ids.items()
        }
        self._ranks = (
            raw_scores
            if all(score.is_integer() for score in raw_scores.values())
            else None
        )
        if self._ranks:
            harmonic = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
            self._scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(piece_ids, 1)
            }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        suffixes = (
            piece[start:] for piece in piece_ids for start in range(1, len(piece))
        )
        self._endings = dict.fromkeys(suffixes, _NEG_INF) | self._scores
        self._merges = lru_cache(1 << 14)(self._merges)
        self._followers: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_judged = 0

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts at boundaries no piece can span. Return the words and each text's first word index.

        With typical models, a word includes its leading spaces, and punctuation and digits are split off.
        """
        normalised = [
            self.model.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_raw_bytes(pa.array(normalised, pa.large_string()))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return from_raw_bytes(data, starts), np.searchsorted(starts, offsets)

    def advance(self, word: str, path: list[State]) -> State:
        """Return the Viterbi state for the next character of ``word``, given the states of all shorter prefixes."""
        end = len(path)
        suffix_scores = self._endings
        candidates = []
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(piece := word[start:end])
            if score is None:
                break
            if score is not _NEG_INF:
                prev_state = path[start]
                candidates.append((prev_state[0] + score, -start, piece, prev_state))
        if word[end - 1] not in self._ids:
            candidates.append(
                (path[-1][0] + self._unknown_score, 1 - end, word[end - 1], path[-1])
            )
        candidates.sort()
        forward_score, _, piece, prev_state = candidates.pop()
        if self._ranks:
            while candidates:
                can_follow = self._followers[prev_state[1]].get(piece)
                if (
                    can_follow
                    or can_follow is None
                    and self._judge(prev_state[1], piece)
                ):
                    break
                forward_score, _, piece, prev_state = candidates.pop()
        num_tokens = (
            1 if piece in self._ids else len(self._spell(piece)) // ID_TYPE.itemsize
        )
        return forward_score, piece, prev_state[2] + num_tokens

    def trace_back(self, path: list[State]) -> bytes:
        """Backtrack from the last state and return the ids of the best segmentation, packed as ``ID_TYPE``."""
        end, ids = len(path) - 1, []
        while end:
            piece = path[end][1]
            ids.append(self._ids.get(piece) or self._spell(piece))
            end -= len(piece)
        return b"".join(reversed(ids))

    def _spell(self, char: str) -> bytes:
        """Encode an out-of-vocabulary character with byte fallback if available, otherwise as the unknown piece."""
        byte_ids = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()]
        return _pack_ids(
            byte_ids[:1] if self.model.is_unknown(byte_ids[0]) else byte_ids
        )

    def _judge(self, left: str, right: str) -> bool:
        """Check whether ``right`` may follow ``left`` and cache the result."""
        self._pairs_judged += 1
        if self._pairs_judged % _MAX_CACHED_PAIRS == 0:
            self._followers.clear()
        can_follow = self._followers[left][sys.intern(right)] = self._stay_apart(
            left, right
        )
        return can_follow

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE to the concatenation of two pieces yields the same two pieces."""
        left_merges = self._merges(left)
        right_merges = self._merges(right)
        if right_merges[-1][1] != right:
            return False
        left_idx = right_idx = 0
        while left:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_merges[left_idx],
                right_merges[right_idx],
            )
            boundary_rank = self._ranks.get(tail + head, _NEG_INF)
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return False
            if left_rank < right_rank:
                right_idx += 1
            elif left_rank > _NEG_INF:
                left_idx += 1
            else:
                break
        return True

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) for each BPE merge step of a piece."""
        symbols, steps = list(piece) or [""], []
        while True:
            ranks = [
                self._ranks.get(first + second, _NEG_INF)
                for first, second in pairwise(symbols)
            ]
            steps.append(
                (best_rank := max(ranks, default=_NEG_INF), symbols[0], symbols[-1])
            )
            if best_rank == _NEG_INF:
                return steps
            idx = ranks.index(best_rank)
            symbols[idx : idx + 2] = [sys.intern(symbols[idx] + symbols[idx + 1])]


def _pack_ids(piece_ids: list[int]) -> bytes:
    return b"".join(
        piece_id.to_bytes(ID_TYPE.itemsize, "little") for piece_id in piece_ids
    )
