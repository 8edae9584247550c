"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte position of a text from what stands before and
after it; a document's language is the one with the highest mean probability.
It is small, trained in NumPy by backpropagation through time, and runs over
whole texts in parallel windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import ship_code

#: Hidden units in each direction, and bytes that the network reads in a row.
HIDDEN, SPAN = 8, 64
#: Training reads this many labelled documents at most, one window of so many characters from each.
SAMPLE, SAMPLE_CHARS = 3000, 600
STEPS, BATCH, RATE = 180, 192, 0.03
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class _Direction:
    """One gated recurrent layer; the gates are update, reset and new state."""

    bytes_in: np.ndarray  # 256 x 3 hidden
    state_in: np.ndarray  # hidden x 3 hidden

    @classmethod
    def start(cls, rng: np.random.Generator) -> "_Direction":
        return cls(*(rng.normal(0, s, (n, 3 * HIDDEN)).astype(np.float32) for n, s in ((256, 0.3), (HIDDEN, 0.3))))

    def run(self, codes: np.ndarray, real: np.ndarray | None = None, keep: list | None = None) -> np.ndarray:
        """States after each step, ``steps x texts x hidden``; padding resets the state. ``keep`` gets what training needs."""
        steps, n = codes.shape
        out = np.empty((steps, n, HIDDEN), np.float32)
        h = np.zeros((n, HIDDEN), np.float32)
        for t in range(steps):
            x, q = self.bytes_in[codes[t]], h @ self.state_in
            gates = _sigmoid(x[:, : 2 * HIDDEN] + q[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * q[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, update, reset, new, q[:, 2 * HIDDEN :]))
            h = new + update * (h - new)
            if real is not None:
                h *= real[t][:, None]
            out[t] = h
        return out

    def gradients(self, codes: np.ndarray, kept: list, from_above: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight tables, from the last step back to the first."""
        into_bytes, into_state = np.zeros_like(self.bytes_in), np.zeros_like(self.state_in)
        dh = np.zeros_like(from_above[0])
        for t in range(len(codes) - 1, -1, -1):
            h, update, reset, new, q = kept[t]
            dh = dh + from_above[t]
            dnew = dh * (1 - update) * (1 - new**2)
            dupdate = dh * (h - new) * update * (1 - update)
            dreset = dnew * q * reset * (1 - reset)
            dq = np.concatenate([dupdate, dreset, dnew * reset], axis=1)
            np.add.at(into_bytes, codes[t], np.concatenate([dupdate, dreset, dnew], axis=1))
            into_state += h.T @ dq
            dh = dh * update + dq @ self.state_in.T
        return [into_bytes, into_state]


@dataclass
class LanguageModel:
    """The trained network with the languages it knows."""

    languages: list[str]
    forward: _Direction
    backward: _Direction
    out: np.ndarray  # 2 hidden + 1 x languages

    def weights(self) -> list[np.ndarray]:
        return [self.forward.bytes_in, self.forward.state_in, self.backward.bytes_in, self.backward.state_in, self.out]

    def positions(self, codes: np.ndarray, real: np.ndarray | None = None, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each language at each position, and the states they come from."""
        back = None if real is None else real[::-1]
        keep = keep or (None, None)
        states = np.concatenate([self.forward.run(codes, real, keep[0]), self.backward.run(codes[::-1], back, keep[1])[::-1]], axis=2)
        scores = states @ self.out[:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all positions of each text; a text without bytes gets equal ones."""
        sums = np.zeros((len(texts), len(self.languages)))
        windows = ((i, t[s : s + SPAN]) for i, t in enumerate(texts) for s in range(0, len(t), SPAN))
        for some in batched(windows, 2048):
            codes = np.frombuffer(b"".join(w.ljust(SPAN, b"\0") for _, w in some), np.uint8).reshape(-1, SPAN).T
            sizes = np.array([len(w) for _, w in some])
            real = (np.arange(SPAN)[:, None] < sizes).astype(np.float32)
            pooled = np.einsum("tnk,tn->nk", self.positions(np.ascontiguousarray(codes), real)[0], real)
            np.add.at(sums, [i for i, _ in some], pooled)
        sums += 1e-9
        return sums / sums.sum(axis=1, keepdims=True)


def train(texts: list[bytes], languages: list[str], seed: int = 1) -> LanguageModel:
    """Fit the network on labelled texts, each language drawn equally often, with Adam."""
    known = sorted(set(languages))
    rng = np.random.default_rng(seed)
    model = LanguageModel(known, _Direction.start(rng), _Direction.start(rng), rng.normal(0, 0.1, (2 * HIDDEN + 1, len(known))).astype(np.float32))
    by = [[t for t, own in zip(texts, languages) if own == lang and t] for lang in known]
    by = [own or [b" "] for own in by]
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    for step in range(1, STEPS + 1):
        goal = np.arange(BATCH) % len(known)
        rows = []
        for k in goal:
            text = by[k][rng.integers(len(by[k]))]
            at = rng.integers(max(1, len(text) - SPAN + 1))
            rows.append((text[at : at + SPAN] * SPAN)[:SPAN])
        codes = np.frombuffer(b"".join(rows), np.uint8).reshape(BATCH, SPAN).T
        keep: tuple[list, list] = ([], [])
        found, states = model.positions(codes, keep=keep)
        found[:, np.arange(BATCH), goal] -= 1
        found /= BATCH * SPAN
        above = found @ model.out[:-1].T
        flat = states.reshape(-1, 2 * HIDDEN)
        out = np.vstack([flat.T @ found.reshape(-1, len(known)), found.sum(axis=(0, 1))])
        slopes = [
            *model.forward.gradients(codes, keep[0], above[:, :, :HIDDEN]),
            *model.backward.gradients(codes[::-1], keep[1], above[::-1, :, HIDDEN:]),
            out,
        ]
        for w, g, m, v in zip(model.weights(), slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", order: Column | None = None) -> LanguageModel | None:
    """Train on a sample of at most ``SAMPLE`` labelled documents; None if there are none.

    ``order`` ranks the documents, the lowest being sampled; by default a hash
    of the text. From each the driver gets one window of ``SAMPLE_CHARS``.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    order = F.xxhash64(text) if order is None else order
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    rows = known.select(order.alias("at"), F.substring(text, start, F.lit(SAMPLE_CHARS)).alias("text"), F.col(lang).alias("lang")).orderBy("at").limit(SAMPLE).collect()
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", to: str = "language") -> DataFrame:
    """Add a struct ``(lang, score)``: the likeliest language of each whole text and its mean probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text without a model.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def label(texts: pa.Array) -> pa.Array:
        network = shared.value
        found: list[dict] = []
        for start in range(0, len(texts), 200):
            some = [t.as_py() or "" for t in texts[start : start + 200]]
            read = [t.encode() if network and _LETTER.search(t) else b"" for t in some]
            for own, chances in zip(read, network.documents(read) if network else some):
                best = int(np.argmax(chances)) if own else -1
                found.append({"lang": network.languages[best], "score": float(chances[best])} if own else {"lang": UNKNOWN, "score": 0.0})
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return docs.withColumn(to, label(F.col(text)))
