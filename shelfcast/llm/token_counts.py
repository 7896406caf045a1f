"""Count tokens without materializing the token sequences."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.corpus import select_texts
from shelfcast.llm.lattice import INITIAL_STATE, Lattice
from shelfcast.llm.tasks import Columns, WorkerLocal, map_texts
from shelfcast.llm.words import (
    CACHE_SLICE_BYTES,
    WordCache,
    from_raw_bytes,
    to_raw_bytes,
)
from shelfcast.sources.folders import Folder

_WORDS_PER_TRIE = 2_000
_TERMINAL_DTYPE = np.dtype([("score", "<f8"), ("tokens", "<i4")])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_tokens, n_pretokens`` and the summed unigram ``log_prob`` for each row.

    ``n_tokens`` is the length of the text when encoded with the SentencePiece model at ``model_path``.
    Pre-tokens, mostly words, come from splitting at boundaries that no piece can span. Null and
    empty texts return zeros. Each worker scores a distinct pre-token once, and no shuffle is needed.
    """
    model_bytes = Folder(docs.sparkSession, model_path).read_bytes()

    def build_worker_state() -> tuple[Lattice, WordCache]:
        lattice = Lattice(model_bytes)
        return lattice, WordCache(partial(_compute_terminals, lattice))

    worker_state = WorkerLocal(build_worker_state)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        lattice, word_cache = worker_state.get()
        words, offsets = lattice.marked_words(batch["text"])
        terminals = to_raw_bytes(word_cache.look_up(words))[0].view(_TERMINAL_DTYPE)
        text_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.bincount(
                text_indices, terminals["tokens"], len(batch)
            ).astype(np.int64),
            "n_pretokens": np.diff(offsets),
            "log_prob": np.bincount(text_indices, terminals["score"], len(batch)),
        }

    schema = "doc_id long, n_tokens long, n_pretokens long, log_prob double"
    return map_texts(
        select_texts(docs), count_batch_tokens, schema, slice_bytes=CACHE_SLICE_BYTES
    )


class ScoredTrie:
    """A trie of pre-tokens in which each node stores the forward score and token count of its prefix."""

    def __init__(self, lattice: Lattice) -> None:
        self._lattice = lattice
        self._children: dict[tuple[int, str], int] = {}
        self.states = [INITIAL_STATE]

    def insert(self, word: str) -> tuple[float, int]:
        """Insert ``word``, scoring any new prefixes, and return its terminal node's score and token count."""
        node, path = 0, [INITIAL_STATE]
        for char in word:
            node = self._children.setdefault((node, char), len(self.states))
            if node == len(self.states):
                self.states.append(self._lattice.advance(word, path))
            path.append(self.states[node])
        score, _, n_tokens = path[-1]
        return score, n_tokens


def _compute_terminals(lattice: Lattice, words: list[str]) -> pa.Array:
    """Return each word's packed score and token count, using one trie per sorted chunk to bound trie size."""
    terminals = np.empty(len(words), _TERMINAL_DTYPE)
    order = sorted(range(len(words)), key=words.__getitem__)
    for start in range(0, len(order), _WORDS_PER_TRIE):
        trie, indices = ScoredTrie(lattice), order[start : start + _WORDS_PER_TRIE]
        terminals[indices] = [trie.insert(words[i]) for i in indices]
    offsets = np.arange(len(words) + 1) * _TERMINAL_DTYPE.itemsize
    return from_raw_bytes(terminals.view(np.uint8), offsets, pa.large_binary())
