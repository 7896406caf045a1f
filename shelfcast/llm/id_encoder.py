"""Encode texts as serialized token ids using the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.tasks import sizes_to_offsets
from shelfcast.llm.words import WordCache, from_raw_bytes, to_raw_bytes

_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION_SUFFIXES = ("", *".,;:!?")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{''.join(_PUNCTUATION_SUFFIXES)}]?)")
_SPACING_PROBE = " It's  one,\ttwo .\n3 \r\x0b\x0c four \u0301five! "


def id_type(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    return np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


class IdEncoder:
    """Serializes each text as its token ids followed by ``end_id``.

    There are two fast paths, each enabled only if it leaves this tokenizer's ids unchanged on probe inputs.
    If the tokenizer discards whitespace, encodings are cached per distinct word. Words of plain Latin letters
    are passed directly to the tokenizer's model, skipping per-word normalization and pre-tokenization.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self.id_type = id_type(self._tokenizer, end_id)
        self._end = np.array([end_id], self.id_type).tobytes()
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._marks = {suffix: self._encode(suffix) for suffix in _PUNCTUATION_SUFFIXES}

        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *added,
            *(
                f"{word}{suffix}"
                for word in (_LETTERS, "camelCase", "The")
                for suffix in _PUNCTUATION_SUFFIXES
            ),
        ]
        can_encode_plain = all(
            self._encode_plain(word) == self._encode(word) for word in probes
        )
        encode_word = self._encode_plain if can_encode_plain else self._encode
        per_word_ids = list(
            chain.from_iterable(map(self._encode, _SPACING_PROBE.split()))
        )
        ignores_whitespace = per_word_ids == self._encode(_SPACING_PROBE)
        self._memo = (
            WordCache(lambda words: self._pack(map(encode_word, words)))
            if ignores_whitespace
            else None
        )

    def serialize(self, texts: pa.Array) -> list[bytes]:
        if self._memo:
            words = pc.ascii_split_whitespace(texts)
            data, offsets = to_raw_bytes(self._memo.look_up(words.flatten()))
            encoded = from_raw_bytes(
                data, offsets[words.offsets.to_numpy()], pa.large_binary()
            )
        else:
            encoded = self._pack(map(self._encode, texts.to_pylist()))
        return [ids + self._end for ids in encoded.to_pylist()]

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_plain(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._encode(word)
        letters, suffix = match.groups()
        return [
            token.id for token in self._tokenize(letters.translate(self._spellings))
        ] + self._marks[suffix]

    def _as_the_model_sees(self, letter: str) -> str:
        if normalizer := self._tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _pack(self, encodings: Iterable[list[int]]) -> pa.Array:
        flat_ids, sizes = [], []
        for ids in encodings:
            flat_ids += ids
            sizes.append(len(ids))
        offsets = sizes_to_offsets(sizes) * self.id_type.itemsize
        return from_raw_bytes(
            np.array(flat_ids, self.id_type).view(np.uint8), offsets, pa.large_binary()
        )
