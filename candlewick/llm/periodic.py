"""Runs of words that repeat with a fixed period, such as a phrase printed over and over.

A run is a stretch of words that equals itself moved by its period, goes round
at least three times and can't be made longer. Runs are found through string
synchronising sets: at each scale, positions are chosen by hashes of the words
that follow, so equal stretches choose equal positions. Within a run, a chosen
position comes again one period later with the same words behind it; such
pairs propose periods, which are then checked word by word. Where the text
itself repeats with a much smaller period, hashes tie and nothing is chosen.
Those regions are the runs found at smaller scales, and the smallest periods
are searched directly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import ship_code

#: Times that a run goes round at least, and its least number of words.
ROUNDS, LEAST = 3, 24
#: The smallest scale of synchronising sets; periods below twice this are searched directly.
SCALE = 4
#: Characters of text that are searched together.
CHUNK = 4 << 20
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit values, equal for equal inputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _followed(hashes: np.ndarray, by: int) -> np.ndarray:
    """Hashes of stretches twice as long, for as many positions as have one."""
    return _mixed(hashes[:-by] * np.uint64(3) + hashes[by:])


def _small_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` whose period is below twice the smallest scale."""
    found = []
    for period in range(1, 2 * SCALE):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) > 1)
            starts, lasts = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)]
            whole = lasts + 1 - starts >= (ROUNDS - 1) * period
            found += zip(starts[whole].tolist(), (lasts[whole] + 1 + period).tolist(), [period] * int(whole.sum()))
    return found


def _synchronising(hashes: np.ndarray, scale: int, periodic: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions whose stretch of ``scale`` words, or the one ``scale`` later, has the least hash of those between."""
    ranks = hashes.copy()
    for start, end, period in periodic:
        if 3 * period <= scale <= end - start:
            ranks[start : end - scale + 1] = NEVER
    least, span = ranks, 1
    while span < scale:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    n = max(0, len(ranks) - scale)
    least = np.minimum(least[:n], ranks[scale:])
    return np.flatnonzero(((least == ranks[:n]) | (least == ranks[scale:])) & (least != NEVER))


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` that equals itself moved by ``period``."""
    low, high, step = at, at, 32
    while high + period < len(words):
        part = words[high : high + step]
        moved = words[high + period : high + period + step]
        differ = np.flatnonzero(part[: len(moved)] != moved)
        high += int(differ[0]) if len(differ) else len(moved)
        if len(differ):
            break
        step *= 2
    step = 32
    while low > 0:
        first = max(0, low - step)
        differ = np.flatnonzero(words[first:low] != words[first + period : low + period])
        low = first + int(differ[-1]) + 1 if len(differ) else first
        if len(differ):
            break
        step *= 2
    return low, high + period


def _repeats(words: np.ndarray, chosen: np.ndarray, contexts: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """The stretches around pairs of chosen positions with equal contexts, 2 to 4 scales apart."""
    pairs = []
    for later in range(1, len(chosen)):
        apart = chosen[later:] - chosen[:-later]
        if apart.min() > 4 * scale - 2:
            break
        near = np.flatnonzero((apart <= 4 * scale - 2) & (apart >= 2 * scale - 1) & (contexts[later:] == contexts[:-later]))
        pairs += zip(apart[near].tolist(), chosen[near].tolist())
    found, last, end = [], 0, 0
    for period, at in sorted(pairs):
        if period != last or at + period >= end:
            start, end = _extent(words, at, period)
            found.append((start, end, period))
        last = period
    return found


def _whole(runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Stretches that go round often enough, each once with its smallest period."""
    rows = np.array(runs, np.int64).reshape(-1, 3)
    rows = rows[rows[:, 1] - rows[:, 0] >= ROUNDS * rows[:, 2]]
    rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
    return rows[np.append(True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1))] if len(rows) else rows


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of at least :data:`LEAST` words, as rows ``(start, end, period)`` by start, then period.

    ``words`` holds texts as whole numbers one after another, the longest
    first, each followed by a number that occurs nowhere else; ``lengths`` are
    their lengths without it. The period of a run is its smallest one.
    """
    runs = _whole(_small_periods(words))
    hashes, scale, ends = _mixed(words.astype(np.uint64)), SCALE, np.cumsum(lengths + 1)
    for span in (1, 2):
        hashes = _followed(hashes, span)
    # periods of a scale start below twice the scale, and a text must hold three of them
    while (texts := int(np.count_nonzero(lengths >= ROUNDS * (2 * scale - 1)))) > 0:
        hashes = hashes[: ends[texts - 1] - scale + 1]
        contexts = _followed(hashes, scale)
        chosen = _synchronising(hashes, scale, runs)
        chosen = chosen[chosen < len(contexts)]
        runs = _whole([*map(tuple, runs), *_repeats(words, chosen, contexts[chosen], scale)])
        hashes, scale = contexts, 2 * scale
    return runs[runs[:, 1] - runs[:, 0] >= LEAST]


def _searched(texts: pa.Array) -> pa.StructArray:
    """The runs of each text, counted from its first word, and the text without their repeats."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
    flat, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    flat, owner = flat.filter(pa.array(real)), owner[real]
    lengths = np.bincount(owner, minlength=len(texts))
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum(lengths) - lengths  # of the texts as they came
    moved = np.cumsum(lengths[order] + 1) - lengths[order] - 1  # longest first, with a separator after each
    place = np.empty(len(texts), np.int64)
    place[order] = moved
    at = np.arange(len(flat)) - starts[owner] + place[owner]
    words = -1 - np.arange(len(flat) + len(texts))
    words[at] = flat.dictionary_encode().indices.to_numpy()
    runs = find_runs(words, lengths[order])

    nth = np.searchsorted(moved, runs[:, 0], side="right") - 1
    text = order[nth]
    by_text = np.lexsort((runs[:, 2], runs[:, 0], text))
    runs, text = runs[by_text], text[by_text]
    start, length = runs[:, 0] - place[text], runs[:, 1] - runs[:, 0]
    edges = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edges, starts[text] + start + runs[:, 2], 1)
    np.add.at(edges, starts[text] + start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    offsets = np.append(0, np.cumsum(np.bincount(owner[kept], minlength=len(texts))))
    left = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat.filter(pa.array(kept)))
    rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(runs[:, 2])], ["start", "length", "period"])
    bounds = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), rows), pc.binary_join(left, " ")], ["runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text", to: str = "repeats") -> DataFrame:
    """Add all periodic runs of each whole text, and the text with one round of each, as the struct ``to``.

    ``to.runs`` are structs ``(start, length, period)`` in words from 0, by
    start, then period: every run of at least :data:`LEAST` words that goes
    round :data:`ROUNDS` times. ``to.collapsed`` joins by one space the words
    that no run holds after its first round. Words end at ASCII white space. A
    null text counts as empty and has no runs; repeated rows stay, and other
    columns are kept, except one that is named like ``to``, which is replaced.
    """
    ship_code(docs.sparkSession)

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def searched(texts: pa.Array) -> pa.Array:
        # cut into groups of bounded length, but for single long texts
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.append(np.flatnonzero(np.diff(ends // CHUNK)) + 1, len(texts)) if len(texts) else np.array([0])
        parts = [_searched(texts[a:b]) for a, b in zip(np.append(0, cuts[:-1]).tolist(), cuts.tolist())]
        return pa.concat_arrays(parts)

    return docs.withColumn(to, searched(F.col(text)))
