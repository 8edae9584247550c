"""The conversation trie, periodic runs and source mixes on small made-up rows, against brute force."""

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from candlewick.llm import mixing, periodic, prefixes

# ---------------------------------------------------------------- conversation trie

#: Made-up turns: shared openings, copies, a long conversation, nulls, repeated rows and repeated turn numbers.
TALKS = {
    1: [("user", "hello there"), ("bot", "hi"), ("user", "bye")],
    2: [("user", "hello there"), ("bot", "hi"), ("user", "bye")],
    3: [("user", "hello there"), ("bot", "no  such\nthing")],
    5: [("user", "hello there")],
    6: [("", "")],
    7: [("user", f"turn {i}") for i in range(40)],
    8: [("user", f"turn {i}") for i in range(25)] + [("bot", "x")] * 3,
    9: [("bot", "hello there")],
}


def trie(talks: dict) -> list[tuple]:
    """One row per opening, by listing all of them."""
    members: dict = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, here = children.get(node, []), members[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + ((len(here) - 1) * len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(here) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(here), len(node), parent, len(here), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, i or None, r or None, t or None, 0) for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int").repartition(3)


@pytest.mark.parametrize("share, band", [(1 / 1000, 10_000), (0.1, 3), (1.0, 2)])
def test_trie_matches_listing_all_openings(spark, turns, share, band):
    more = spark.createDataFrame([(0,), (5,)], "conv_id long")
    assert sorted(map(tuple, prefixes.prefix_trie(turns, more, share, band).collect())) == trie({**TALKS, 0: []})


def test_trie_of_no_conversations_is_empty(turns):
    assert prefixes.prefix_trie(turns.limit(0)).count() == 0
    assert sorted(map(tuple, prefixes.prefix_trie(turns).collect())) == trie(TALKS)


def test_messages_arrive_in_order_after_spilling():
    rng = random.Random(2)
    queue, sent = prefixes.Messages(in_memory=7), Counter()
    for level in range(30):
        for _ in range(20):
            receiver, value = (level + 1, rng.randrange(5)), rng.randrange(100)
            queue.send(receiver, (value,))
            sent[receiver] += value
        for place in range(5):
            assert sum(v for (v,) in queue.receive((level, place))) == sent[level, place]


# ---------------------------------------------------------------- periodic runs


def runs_of(words: list[str]) -> tuple[list[tuple], str]:
    """Runs of a text and what is left without repeats, by trying every period at every place."""
    seen, kept = {}, [True] * len(words)
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= 3 * period:
                seen.setdefault((start, i + period - start), period)
            i += 1
    runs = sorted((s, n, p) for (s, n), p in seen.items() if n >= 24)
    for start, length, period in runs:
        kept[start + period : start + length] = [False] * (length - period)
    return runs, " ".join(w for w, k in zip(words, kept) if k)


def phrases(rng: random.Random) -> str:
    """A made-up text in which phrases go round, some of them made of shorter rounds."""
    words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([0, 1, 30, 200, 500]))]
    for _ in range(3 if len(words) > 30 else 0):
        at = rng.randrange(len(words) - 20)
        phrase = words[at : at + rng.randint(1, max(1, (len(words) - at) // 3))]
        if len(phrase) > 6 and rng.random() < 0.5:
            phrase = [phrase[i % rng.randint(1, 2)] for i in range(len(phrase) - 1)] + ["z"]
        words[at : at + 4 * len(phrase)] = (phrase * 5)[: rng.randint(2 * len(phrase), 5 * len(phrase))]
    return rng.choice(["", " \n"]) + "  ".join(words) + rng.choice(["", "\t"])


def test_runs_match_every_period_at_every_place(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "é " * 50, *(phrases(rng) for _ in range(150))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic.with_runs(docs).collect()
    assert len(found) == len(rows) and {r["runs"] for r in found} == {"clash"}
    for r in found:
        runs, left = runs_of((r["text"] or "").split())
        assert ([tuple(x) for x in r["repeats"]["runs"]], r["repeats"]["collapsed"]) == (runs, left)
    assert periodic.with_runs(docs.limit(0)).count() == 0


def test_runs_in_a_very_long_text():
    phrase = [f"w{i}" for i in range(5_000)]
    text = " ".join(["start", *phrase * 4, *["on", "and"] * 20_000, "end"])
    found = periodic._searched(pa.array([text, "short"])).to_pylist()
    assert [tuple(r.values()) for r in found[0]["runs"]] == [(1, 20_000, 5_000), (20_001, 40_000, 2)]
    assert found[0]["collapsed"] == " ".join(["start", *phrase, "on", "and", "end"])


# ---------------------------------------------------------------- source mixes

#: Made-up sources: weight and record sizes; one holds most of all records, one no token, one is null.
SOURCES = {"a": (5, [3, 0, 400]), "b": (1, [7] * 300), "c": (2, [0, 0]), None: (2, [90, 1, None]), "d": (3, [5000])}


def test_mix_meets_the_targets(spark):
    rows = [(i % 50, s, n, "clash") for s, (_, sizes) in SOURCES.items() for i, n in enumerate(sizes)]
    records = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").repartition(4)
    weights = spark.createDataFrame([(s, i, w) for i, (s, (w, _)) in enumerate(SOURCES.items())], "source string, source_id int, weight int")
    mixed = mixing.mix(records, weights, share=1.5, most=2.0, block=64)
    kept = {r["record"]: r for r in mixed.records.collect()}
    pieces = mixed.pieces.collect()
    assert Counter((r["doc_id"], r["size"]) for r in kept.values()) == Counter((i, n or 0) for i, _, n, _ in rows)

    held = {s: sum(n or 0 for n in sizes) for s, (_, sizes) in SOURCES.items()}
    level = 1.5 * sum(held.values()) / sum(w for w, _ in SOURCES.values())
    for _ in range(100):  # share what is left above the limits until nothing is
        stopped = {s for s in held if SOURCES[s][0] * level >= 2 * held[s]}
        level = (1.5 * sum(held.values()) - sum(2 * held[s] for s in stopped)) / sum(w for s, (w, _) in SOURCES.items() if s not in stopped)
    due = {held[s]: min(2 * held[s], w * level) for s, (w, _) in SOURCES.items()}
    taken: Counter = Counter()
    for p in pieces:
        record = kept[p["record"]]
        assert 0 <= p["start"] and p["length"] > 0 and p["start"] + p["length"] <= record["size"]
        taken[record["source_size"]] += p["length"]
        taken["record", p["record"]] += p["length"]
    for r in kept.values():
        assert math.isclose(r["target"], due[r["source_size"]]) and taken["record", r["record"]] <= 2 * r["size"]
    assert all(taken[size] == math.floor(target + 1e-9) for size, target in due.items())
    slots: Counter = Counter()
    for p in pieces:
        slots[p["slot"]] += p["length"]
    assert max(slots.values()) == 64 and sum(n < 64 for n in slots.values()) <= len(SOURCES)

    again = mixing.mix(records.repartition(2), weights, share=1.5, most=2.0, block=64)
    told = lambda m: sorted(map(tuple, m.pieces.join(m.records, "record").select("slot", "doc_id", "size", "start", "length").collect()))
    assert told(again) == told(mixed)
    nothing = mixing.mix(records.limit(0), weights)
    assert nothing.records.count() == nothing.pieces.count() == 0


def test_any_stretch_of_the_schedule_keeps_the_shares(spark):
    blocks = [500, 300, 150, 50]
    dealt = mixing.schedule(spark.createDataFrame(list(enumerate(blocks)), "source_id int, blocks long")).orderBy("slot").collect()
    assert Counter(r["source_id"] for r in dealt) == dict(enumerate(blocks))
    assert all([r["block"] for r in dealt if r["source_id"] == s] == list(range(n)) for s, n in enumerate(blocks))
    for end in range(100, 900, 100):
        seen = Counter(r["source_id"] for r in dealt[:end])
        assert all(abs(seen[s] - end * n / 1000) < 6 for s, n in enumerate(blocks))
