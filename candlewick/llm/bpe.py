"""Byte-level BPE encoding and decoding in linear time.

Merging pairs by rank again and again is slow on long pieces. The same ids come
from walking left to right: take the longest token that matches, step back to a
shorter one where two neighbours would not have been left unmerged, and never
try a position again that led nowhere. Whether two tokens can stand side by
side depends on them alone, so each pair is tested once and remembered. Short pieces,
nearly all of a text, are merged by the definition instead, many side by side.
"""

from __future__ import annotations

from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tokens import PATTERN, TextEncoder, read_ranks, tokenizer_file
from candlewick.session import ship_code

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Most token pairs that a worker remembers.
PAIRS = 2_000_000
#: Longest piece, in bytes, that is merged side by side with others.
SHORT = 48
#: Stands for two tokens that no merge joins.
APART = np.iinfo(np.int32).max


class BytePairCoder:
    """Encodes and decodes by the ranks of a byte-level vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.split = regex.compile(pattern)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.matcher = ahocorasick.Automaton()
        self.lengths = {i: len(token) for token, i in ranks.items()}
        self.shorter: dict[int, int | None] = {}
        self.halves: dict[int, list[int]] = {}  # the two tokens that a token's last merge joins
        for token, i in ranks.items():
            if len(token) > 1:
                halves = self.merged(token, down_to=2)
                if len(halves) > 2:
                    continue  # merges never lead there; it stands only for a whole piece
                self.halves[i] = halves
            self.matcher.add_word(token.decode("latin-1"), (i, len(token)))
        for token, i in ranks.items():
            ends = (n for n in range(len(token) - 1, 0, -1) if token[:n].decode("latin-1") in self.matcher)
            n = next(ends, None)
            self.shorter[i] = ranks[token[:n]] if n else None
        self.matcher.make_automaton()
        joined = [(ranks[token[:n]] << 32 | ranks[token[n:]], i) for token, i in ranks.items() for n in range(1, len(token)) if token[:n] in ranks and token[n:] in ranks]
        self.joined, self.joins = np.array(sorted(joined) or [(-1, APART)], np.int64).T.copy()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.first_joins = self._joins(self.single[:, None], self.single[None, :])

    def _joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of tokens merge to, or ``APART``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.joined, pair), len(self.joined) - 1)
        return np.where(self.joined[at] == pair, self.joins[at], APART).astype(np.int32)

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many short pieces as little-endian unsigned 32-bit numbers.

        Pieces of one length are the rows of a matrix. In each step every row
        merges its pair of lowest rank, the leftmost first, and so loses one column.
        """
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), int, len(pieces))
        for size in np.unique(sizes[sizes > 0]):
            own = np.flatnonzero(sizes == size)
            values = np.frombuffer(b"".join([pieces[i] for i in own]), np.uint8).reshape(-1, size)
            parts, joins = self.single[values], self.first_joins[values[:, :-1], values[:, 1:]]
            while len(own):
                width, rows = parts.shape[1], np.arange(len(own))
                at = joins.argmin(1) if width > 1 else np.zeros(len(own), int)
                best = joins[rows, at] if width > 1 else np.full(len(own), APART, np.int32)
                ended = best == APART
                if ended.any():
                    ids = parts[ended].astype("<u4").tobytes()
                    for n, i in enumerate(own[ended].tolist()):
                        out[i] = ids[4 * width * n : 4 * width * (n + 1)]
                    going = ~ended
                    own, parts, joins, at, best = own[going], parts[going], joins[going], at[going], best[going]
                    rows = rows[: len(own)]
                    if not len(own):
                        break
                parts[rows, at] = best
                stays = np.ones(parts.shape, bool)
                stays[rows, at + 1] = False
                parts = parts[stays].reshape(-1, width - 1)
                stays = np.ones(joins.shape, bool)
                stays[rows, at] = False
                joins = joins[stays].reshape(-1, width - 2)
                before, after = at > 0, at < width - 2
                joins[rows[before], at[before] - 1] = self._joins(parts[rows[before], at[before] - 1], best[before])
                joins[rows[after], at[after]] = self._joins(best[after], parts[rows[after], at[after] + 1])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of many words, each with a space before it; none starts with white space or holds a space."""
        if not words:
            return []
        pieces = self.split.findall(f" {' '.join(words)}")
        found = dict.fromkeys(pieces, b"")
        short = []
        for piece in found:
            own = piece.encode()
            if (whole := self.ranks.get(own)) is not None:
                found[piece] = whole.to_bytes(4, "little")
            elif len(own) > SHORT:
                found[piece] = np.array(self.encode_piece(own), "<u4").tobytes()
            else:
                short.append((piece, own))
        found.update(zip([piece for piece, _ in short], self.encode_short([own for _, own in short])))
        starts = [n for n, piece in enumerate(pieces) if piece[0] == " "]
        ids = [found[piece] for piece in pieces]
        return [ids[a] if b - a == 1 else b"".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]

    def merged(self, piece: bytes, down_to: int = 1) -> list[int]:
        """The ids of a short piece by the definition: merge the pair of lowest rank, the leftmost first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, i = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens as they are side by side; remembered."""
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring tokens.

        Their merges are undone at the border, the latest first. Any two tokens
        that met there were joined if their own merge came before the next one.
        """
        next_merge = len(self.ranks) + 1
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < next_merge:
                return False
            if left in self.halves and (right not in self.halves or left > right):
                next_merge = left
                left = self.halves[left][1]
            elif right in self.halves:
                next_merge = right + 1  # of equal merges the one further left comes first
                right = self.halves[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of a text."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (token, length) in self.matcher.iter(piece.decode("latin-1")):
            longest[end + 1 - length] = token  # matches end later and later, so the longest stays
        lengths, pairs, size = self.lengths, self.pairs, len(piece)
        out: list[int] = []
        dead = bytearray(size + 1)
        at, token = 0, longest[0]
        while at < size:
            end = at + lengths[token]
            if not dead[end] and (not out or ((known := pairs.get((out[-1], token))) or known is None and self._fit(out[-1], token))):
                out.append(token)
                at = end
                token = longest[at] if at < size else None
            elif (less := self.shorter[token]) is not None:
                token = less
            else:
                dead[at] = 1
                token = out.pop()
                at -= lengths[token]
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        ids = [i for piece in self.split.findall(text) for i in self.encode_piece(piece.encode())]
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each id, at its place."""
        return pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.binary())

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; none for null."""
        ids = lists.flatten()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.token_bytes.take(ids)), b"")


@cache
def _coder(folder: str | None) -> tuple[BytePairCoder, TextEncoder]:
    coder = BytePairCoder(read_ranks(tokenizer_file(VOCABULARY, folder)))
    return coder, TextEncoder(coder.encode, coder.encode_words)


def with_token_ids(docs: DataFrame, text: str = "text", to: str = "ids", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as an array; null and empty texts have none."""
    ship_code(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _coder(tokenizer_dir)[1].id_lists(texts)

    return docs.withColumn(to, encode(F.col(text)))


def with_decoded(docs: DataFrame, ids: str = "ids", to: str = "decoded", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the bytes that an array of token ids stands for; null counts as empty."""
    ship_code(docs.sparkSession)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return _coder(tokenizer_dir)[0].decode_lists(lists)

    return docs.withColumn(to, decode(F.col(ids)))
