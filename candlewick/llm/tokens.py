"""Token ids of whole texts by a public byte-level vocabulary, fast on text that repeats its words."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How byte-level vocabularies cut a text into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 0
#: Longest word and most words that a worker remembers, about 250 MB at most.
WORD_CHARS, WORDS = 40, 1_000_000
#: Longer texts are encoded in slices of about this many characters.
SLICE = 1 << 20
#: Words are looked up together for texts of about this many bytes, which bounds memory.
TOGETHER = 4 << 20
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Spaced(Exception):
    """Several white-space characters in a row: where they are cut depends on what follows."""


class TextEncoder(dict):
    """Encodes texts word by word and remembers the words.

    The split pattern always cuts before a space that a visible character
    follows, so such words can be encoded one at a time, each with its space.
    A text with other white space after a space is encoded in one go.
    ``encode`` gives a text's ids as little-endian unsigned 32-bit numbers, and
    ``encode_words`` those of many words at once, each with a space before it.
    """

    def __init__(self, encode: Callable[[str], bytes], encode_words: Callable[[list[str]], list[bytes]] | None = None):
        self.encode = encode
        self.most = WORDS // 4 if encode_words else WORDS  # words that are quick to encode need less memory
        self.encode_words = encode_words or (lambda words: [encode(f" {word}") for word in words])

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Spaced
        ids = self.encode(f" {word}")
        if len(word) <= WORD_CHARS:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self._slice_ids, _slices(text)))

    def id_lists(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each whole text, none for null; several texts together look up each distinct word once."""
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
        ends = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self._ids_together(texts[a:b]) for a, b in zip(ends, ends[1:])])

    def _ids_together(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        ends, coded = split.offsets.to_numpy(), split.values.dictionary_encode()
        words, at, starts = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy(), ends[:-1]
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        spaced = np.array([not word or word[0].isspace() for word in words])
        whole = spaced[at]
        whole[starts] = False
        whole = np.logical_or.reduceat(whole, starts)
        first = [self.ids(text.as_py()) if one else self.encode(words[n]) for text, one, n in zip(texts, whole, at[starts])]
        ids = [*self._of_words(words, spaced), *first, b""]
        at[np.repeat(whole, np.diff(ends))] = len(ids) - 1  # a text encoded in one go has all its ids at its first word
        at[starts] = len(words) + np.arange(len(starts))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))).take(pa.array(at))
        return pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy()[ends]), lists.values)

    def _of_words(self, words: list[str], spaced: np.ndarray) -> list[bytes]:
        """The ids of distinct words, each with a space before it; none for spaced ones. New words are encoded together."""
        found = [b"" if skip else self.get(word) for word, skip in zip(words, spaced.tolist())]
        new = [n for n, ids in enumerate(found) if ids is None]
        if len(self) + len(new) > self.most:
            self.clear()
        for n, ids in zip(new, self.encode_words([words[n] for n in new])):
            found[n] = ids
            if len(words[n]) <= WORD_CHARS:
                self[words[n]] = ids
        return found

    def _slice_ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, words))
        except _Spaced:
            return self.encode(text)


def _slices(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SLICE and (cut := _SAFE_CUT.search(text, start + SLICE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


@cache
def text_encoder(folder: str | None = None) -> TextEncoder:
    """The encoder of this Python process for the default vocabulary.

    Names of special tokens within a text count as ordinary text.
    """
    encoding = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=read_ranks(tokenizer_file(VOCABULARY, folder)), special_tokens={})
    return TextEncoder(lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes())
