"""Encode texts as token ids packed into little-endian 32-bit integers."""

from __future__ import annotations

import os
import re
from string import ascii_letters, punctuation
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterloom.llm.tasks import list_array, split_words

ID_BYTES = 4
_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 64

# A plain word is a sequence of Latin-1 letters with optional trailing punctuation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(punctuation)}]*)")


class Encoder:
    """Encodes whole texts with tokenizer parallelism disabled, since each task has one core."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode_text(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        return list(map(self.encode_text, texts.to_pylist()))


class WordEncoder(Encoder):
    """Faster equivalent of ``Encoder`` for tokenizers that drop whitespace and split punctuation.

    Each distinct word is encoded once and cached. Plain words are normalized and pre-tokenized with
    a per-character translation table, then passed directly to the tokenizer's model. All other
    words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known: dict[str, bytes] = {}
        self._tokenize = self.tokenizer.model.tokenize
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        probe = " \n".join(
            [_LETTERS, *_LETTERS, *(f"Word{mark}{mark}" for mark in punctuation)]
        )
        if self.encode(pa.array([probe])) != [self.encode_text(probe)]:
            raise ValueError("This tokenizer does not encode each word by itself.")

    def _spell(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)[0][0]
        )

    def _encode_word(self, word: str) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word):
            tokens = self._tokenize(match[1].translate(self._spelling))
            ids = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            if trailing_punct := match[2]:
                ids += self._known.get(trailing_punct) or self._encode_word(
                    trailing_punct
                )
        else:
            ids = self.encode_text(word)
        if len(self._known) < _REMEMBERED_WORDS and len(word) <= _LONGEST_REMEMBERED:
            self._known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        unique_words, codes, lengths = split_words(texts)
        words = unique_words.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        ids = pa.array(
            [get_cached(word) or self._encode_word(word) for word in words], pa.binary()
        )
        return pc.binary_join(list_array(ids.take(codes), lengths), b"").to_pylist()
