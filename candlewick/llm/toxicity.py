"""Toxic documents by a string-kernel support vector machine over sentences.

Words are compared by the letter subsequences they share, gaps allowed, so an
insult is still recognised with another ending, a letter left out or characters
put between. A sentence's kernel sums over its words. The machine knows words by
their kernel values against some landmark words (the Nyström method), which are
drawn from the labelled texts of every language.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce
from heapq import nlargest
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import ship_code

#: Subsequences have so many letters within a span; each letter skipped weighs them down.
ORDER, SPAN, DECAY = 4, 6, 0.5
#: The kernel of two words is the cosine of their subsequences, raised to this power.
POWER = 3
#: Letters a to z, then classes for all others, then the mark for a word's start.
LETTERS, MARK = 40, 39
#: Landmarks of each language: words that toxic texts hold more often than clean ones, and words drawn at random.
TELLING, RANDOM = 30, 30
RIDGE = 1.0
#: Share of the sample that only tells how margins turn into probabilities.
HELD_OUT = 0.3
#: So many sentences tell whether a text is toxic: one alone can have a doubtful word by chance, and long texts have many such.
WORST = 3
#: A clean text called toxic is as bad as so many toxic ones missed.
FALSE_ALARM = 2.0
#: How far apart the logits of average toxic and clean texts are.
SHARPNESS = 10.0
#: Training reads this many toxic and twice as many clean documents at most, and of each so many sentences from its whole text.
SAMPLE, SENTENCES = 1200, 120
#: A sentence for training; longer ones are taken in parts.
_PART = r"[^\n]{1,400}?(?:[.!?]\s|\n|\z)|[^\n]{1,400}"
#: Documents of one language are ranked in so many parts, each by itself.
SLICES = 4
#: Longer words are compared in overlapping parts of this length.
WORD_CHARS = 40
WORDS = 1_000_000
_SENTENCE = re.compile(r"[.!?]\s|\n")
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
_STEPS = list(combinations(range(1, SPAN), ORDER - 1))


def sentences(text: str) -> list[list[str]]:
    """The different lower-case words of each sentence; letters spelled out one by one are joined."""
    joined = _SPELLED.sub(lambda m: m.group().replace(" ", ""), text.lower())
    return [words for s in _SENTENCE.split(joined) if (words := list(dict.fromkeys(w.rstrip(".,;:!?") for w in s.split())))]


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence number and weight of all letter subsequences; each word's weights have length 1."""
    marked = "".join("\0" + (w if w.isalpha() else "".join(filter(str.isalpha, w))) for w in words)
    chars = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    plain = (chars >= 97) & (chars <= 122)
    codes = np.where(plain, chars - 97, np.where(chars == 0, MARK, 26 + chars % 13))
    owner = np.cumsum(chars == 0) - 1
    own, sub, weight = [], [], []
    for steps in _STEPS:
        far = steps[-1]
        at = np.flatnonzero(owner[:-far] == owner[far:]) if far < len(codes) else np.empty(0, np.int64)
        own.append(owner[at])
        sub.append(reduce(lambda code, i: code * LETTERS + codes[at + i], steps, codes[at]))
        weight.append(np.full(len(at), DECAY ** (far + 1 - ORDER), np.float32))
    own, sub, weight = map(np.concatenate, (own, sub, weight))
    both = own * LETTERS**ORDER + sub
    order = np.argsort(both)
    both = both[order]
    new = np.flatnonzero(np.diff(both, prepend=-1))  # a word may hold a subsequence several times
    if len(new):
        own, sub, weight = own[order[new]], sub[order[new]], np.add.reduceat(weight[order], new)
    norm = np.sqrt(np.bincount(own, weight**2, len(words)))
    return own, sub, (weight / norm[own]).astype(np.float32)


class Landmarks:
    """Words that others are compared with, as an index from subsequences to landmarks."""

    def __init__(self, words: list[str]) -> None:
        own, sub, weight = _subsequences(words)
        order = np.argsort(sub, kind="stable")
        self.words, self.own, self.weight = words, own[order], weight[order]
        self.first = np.append(0, np.cumsum(np.bincount(sub, minlength=LETTERS**ORDER))).astype(np.int32)

    def kernel(self, words: list[str]) -> np.ndarray:
        """Kernel values of each word with each landmark; a long word counts as the part that is most alike."""
        half = WORD_CHARS // 2
        parts = [(k, w[at : at + WORD_CHARS]) for k, w in enumerate(words) for at in range(0, max(1, len(w) - half), half)]
        out = np.zeros((len(words), len(self.words)), np.float32)
        for start in range(0, len(parts), 4000):
            owner, some = zip(*parts[start : start + 4000])
            own, sub, weight = _subsequences(list(some))
            first, size = self.first[sub], self.first[sub + 1] - self.first[sub]
            ends = np.cumsum(size)
            posts = np.arange(size.sum()) + np.repeat(first - ends + size, size)
            cell = np.repeat(own * len(self.words), size) + self.own[posts]
            cosine = np.bincount(cell, np.repeat(weight, size) * self.weight[posts], len(some) * len(self.words)).astype(np.float32)
            words_of, starts = np.unique(owner, return_index=True)
            best = cosine.reshape(len(some), -1)
            if len(starts) < len(some):
                best = np.maximum.reduceat(best, starts)
            out[words_of] = np.maximum(out[words_of], reduce(np.multiply, [best] * POWER))
        return out


def draw_landmarks(texts: list[str], toxic: np.ndarray, langs: list[str | None], rng: np.random.Generator) -> list[str]:
    """From each language with toxic and clean texts, the words that tell them apart best, and random ones."""
    drawn: dict[str, None] = {}
    for lang in sorted(set(langs), key=str):
        holders, texts_of = (Counter(), Counter()), [0, 0]
        for text, label, own in zip(texts, toxic, langs):
            if own == lang:
                texts_of[label] += 1
                holders[label].update({w[:WORD_CHARS] for s in sentences(text) for w in s})
        if all(texts_of):
            clean, bad = holders
            telling = {w: (n / texts_of[1] - clean[w] / texts_of[0]) / (n + clean[w] + 1) ** 0.5 for w, n in bad.items()}
            drawn |= dict.fromkeys(nlargest(TELLING, sorted(telling), key=telling.__getitem__))
            words = sorted(clean.keys() | bad.keys())
            drawn |= dict.fromkeys(words[i] for i in rng.choice(len(words), min(RANDOM, len(words)), replace=False))
    return [w for w in drawn if sum(map(str.isalpha, w)) >= ORDER - 1]  # shorter words have no subsequence


@dataclass
class ToxicityModel:
    """Weights of the landmarks, and how a document's margin turns into a probability."""

    landmarks: Landmarks | None
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = -1.0
    known: dict[str, float] = field(default_factory=dict)

    def _learn(self, words: set[str]) -> None:
        """Remember what each new word adds to the margin of its sentence."""
        if len(self.known) > WORDS:
            self.known.clear()
        new = list(words - self.known.keys())
        for start in range(0, len(new), 4000):
            some = new[start : start + 4000]
            self.known.update(zip(some, (self.landmarks.kernel(some) @ self.weights).tolist()))

    def margins(self, texts: list[str]) -> np.ndarray:
        """The margins of each text's worst sentences, summed up; 0 for a text without toxic ones."""
        if not self.landmarks:
            return np.zeros(len(texts))
        read = [sentences(t) for t in texts]
        self._learn({w for text in read for s in text for w in s})
        get = self.known.__getitem__
        return np.array([sum(max(0.0, m + self.bias) for m in nlargest(WORST, (sum(map(get, s)) for s in text))) for text in read], float)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of each text to be toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


class _Sentences:
    """Vectors of the sentences of some texts: the sums of their words' landmark coordinates, then a 1 for the bias."""

    def __init__(self, texts: list[str], toxic: np.ndarray, landmarks: Landmarks, whiten: np.ndarray) -> None:
        """Sentences that repeat count once, so a passage that was copied a lot has no more weight than others."""
        numbers: dict[str, int] = {}
        seen: set[int] = set()
        words, lengths, labels = array("i"), array("i"), array("b")
        for text, label in zip(texts, toxic):
            for s in sentences(text):
                if (known := hash((label, *s))) not in seen:
                    seen.add(known)
                    words.extend(numbers.setdefault(w, len(numbers)) for w in s)
                    lengths.append(len(s))
                    labels.append(label)
        self.toxic, self.word = np.array(labels, bool), np.array(words, np.int32)
        self.sentence = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.at = np.empty((len(numbers), whiten.shape[1]), np.float32)
        vocabulary = list(numbers)
        for start in range(0, len(vocabulary), 4000):
            self.at[start : start + 4000] = landmarks.kernel(vocabulary[start : start + 4000]) @ whiten

    def times(self, w: np.ndarray) -> np.ndarray:
        """The product of each sentence's vector with ``w``."""
        each = self.at @ w[:-1].astype(np.float32)
        return np.bincount(self.sentence, each[self.word], len(self.toxic)) + w[-1]

    def summed(self, r: np.ndarray) -> np.ndarray:
        """The sum of the sentences' vectors, each times its number in ``r``."""
        each = np.bincount(self.word, r[self.sentence], len(self.at))
        return np.append(each.astype(np.float32) @ self.at, r.sum())


def _newton(x: _Sentences, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The support vector machine with squared hinge loss: solve for its active rows by conjugate gradients, go as far as that helps, repeat."""
    w, margin = np.zeros(x.at.shape[1] + 1), np.zeros(len(y))
    ridge = np.append(np.full(x.at.shape[1], RIDGE), 0.0)
    loss = lambda w, margin: ridge @ w**2 + cost @ np.maximum(0, 1 - y * margin) ** 2
    for _ in range(12):
        active = cost * (y * margin < 1)
        left = -(ridge * w + x.summed(active * (margin - y)))
        step, way, size = np.zeros(len(w)), left, left @ left
        least = size / 20
        for _ in range(8):
            if size <= least:
                break
            bent = ridge * way + x.summed(active * x.times(way))
            far = size / (way @ bent)
            step, left = step + far * way, left - far * bent
            way, size = left + left @ left / size * way, left @ left
        change, now = x.times(step), loss(w, margin)
        best = min((loss(w + t * step, margin + t * change), t) for t in 0.5 ** np.arange(8))
        if best[0] > now * (1 - 1e-2):
            break
        w, margin = w + best[1] * step, margin + best[1] * change
    return w


def train(texts: list[str], toxic: list[int], langs: list[str | None] | None = None, counts: list[float] | None = None, seed: int = 1) -> ToxicityModel:
    """Fit the machine on texts with a label; ``counts`` says how many texts each one stands for.

    Landmarks are drawn per language in ``langs``; without it all texts count as one language.
    A sentence has the label of its text. Sentences of toxic texts that are
    clean themselves resemble those of clean texts, which outweigh them. The
    probabilities come from texts that the machine has not seen.
    """
    labels = np.array(toxic, int)
    share = np.ones(len(labels)) if counts is None else np.array(counts, float)
    rng = np.random.default_rng(seed)
    held = rng.random(len(labels)) < HELD_OUT
    seen = [t for t, out in zip(texts, held) if not out]
    words = draw_landmarks(seen, labels[~held], [g for g, out in zip(langs or [None] * len(texts), held) if not out], rng)
    if not words:
        return ToxicityModel(None, np.zeros(0), -1.0)
    landmarks = Landmarks(words)
    size, way = np.linalg.eigh(landmarks.kernel(words).astype(float))
    whiten = (way[:, size > 1e-3] / np.sqrt(size[size > 1e-3])).astype(np.float32)
    x = _Sentences(seen, labels[~held], landmarks, whiten)
    bad = x.toxic
    w = _newton(x, np.where(bad, 1.0, -1.0), np.where(bad, 0.5 * (~bad).sum() / bad.sum(), 1.0))
    model = ToxicityModel(landmarks, whiten @ w[:-1].astype(np.float32), float(w[-1]))
    unseen = [t for t, out in zip(texts, held) if out]
    margin, label, share = np.concatenate([model.margins(unseen[i : i + 50]) for i in range(0, len(unseen), 50)] or [np.zeros(0)]), labels[held], share[held]
    if 0 < label.sum() < len(label):
        order = np.argsort(margin, kind="stable")
        margin, label, share = margin[order], label[order], share[order]
        missed = np.append(0, np.cumsum(share * label)) + FALSE_ALARM * np.append(np.cumsum((share * (1 - label))[::-1])[::-1], 0)
        cuts = np.flatnonzero(np.append(True, np.diff(margin) > 0))[1:]  # only between different margins
        if len(cuts):
            best = cuts[np.argmin(missed[cuts])]
            model.slope = SHARPNESS / max(margin[label == 1].mean() - margin[label == 0].mean(), 1e-3)
            model.shift = -model.slope * float(margin[best - 1] + margin[best]) / 2
    model.known = {}
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", lang: str = "lang") -> ToxicityModel | None:
    """Train on a sample of labelled documents; None if there are none.

    At most ``SAMPLE`` toxic and twice as many clean documents are drawn by a
    hash of their key, as many of each language as there are or as its equal
    share; without a column ``lang`` all count as one language. The driver
    gets at most ``SENTENCES`` sentences of each, drawn from the whole text by a
    hash. Rows with a null key, text or label teach nothing; repeated rows count
    as often as they occur; other columns are ignored.
    """
    at = F.xxhash64("key")
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), (F.col(lang) if lang in docs.columns else F.lit("")).alias("lang")).where(F.length("text") > 0)
    known = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    labelled = own.select("key", "lang").join(known, "key")
    groups = {(r["lang"], r["toxic"]): r["count"] for r in labelled.groupBy("lang", "toxic").count().collect()}
    part = Window.partitionBy("lang", "toxic", F.pmod(at, F.lit(SLICES))).orderBy(at, "key")
    ranked = labelled.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= 2 * SAMPLE // SLICES)
    drawn = [ranked.where(F.col("toxic") == label).orderBy("rank", at, "key").limit(most).select("key", "toxic") for label, most in ((1, SAMPLE), (0, 2 * SAMPLE))]
    parts = F.transform(F.regexp_extract_all("text", F.lit(_PART), F.lit(0)), lambda s: F.struct(F.xxhash64(s).alias("at"), s.alias("sentence")))
    some = F.array_join(F.slice(F.array_sort(parts), 1, SENTENCES)["sentence"], "\n")
    joined = own.join(F.broadcast(drawn[0].unionByName(drawn[1])), "key")
    rows = joined.select(at.alias("at"), some.alias("text"), "toxic", "lang").orderBy("at", "text").limit(3 * SAMPLE).collect()
    taken = Counter((r["lang"], r["toxic"]) for r in rows)
    counts = [groups[r["lang"], r["toxic"]] / taken[r["lang"], r["toxic"]] for r in rows]
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], [r["lang"] for r in rows], counts) if rows else None


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", to: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic: null and empty texts score low, all texts 0 without a model.

    Every row is kept, repeated ones too, with its other columns; a column named ``to`` is replaced.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.zeros(len(texts)))
        parts = [[t.as_py() or "" for t in texts[start : start + 100]] for start in range(0, len(texts), 100)]
        return pa.array(np.concatenate([shared.value.scores(part) for part in parts] or [np.zeros(0)]))

    return docs.withColumn(to, score(F.col(text)))
