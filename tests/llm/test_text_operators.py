"""The text operators on small made-up tables with odd rows, against brute force, other libraries and exact round trips."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import bpe, embeddings, languages, lengths, licences, packing, search, sharding, simhash, toxicity
from candlewick.llm.components import connected_components
from candlewick.llm.tokens import PATTERN, TextEncoder, read_ranks, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, key string, size string, fingerprint string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilmnorst", k=rng.randint(1, 7))) + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(n))


#: Made-up texts: nulls, white space only, repeats, a near copy, a very long one and other scripts.
TEXTS = [None, "", " ", "  \n ", "a", "one two", words(1, 300), words(1, 300), words(1, 300).replace("a", "o", 1), words(2, 40_000), "x" * 30_000, "中文 日本語 don't  12'll\té", "퟿́ 🙂🙂", *(words(i, 80) for i in range(3, 40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", "s", "clash", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 400)] + [(7, 7), (None, 3)]
    parent = list(range(500))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    linked = {x for a, b in links if a is not None and a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, root(x)) for x in linked)


@pytest.mark.parametrize("distance", [2, 3])
def test_close_fingerprints_match_all_pairs(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(3):
            q = p
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                q ^= 1 << bit
            prints.add(q)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = {tuple(sorted((a, b))) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in [*signed, None]], "p long"), distance).collect()
    assert sorted(map(tuple, found)) == sorted(near)


def test_fingerprint_variants_are_never_broadcast(spark):
    prints = spark.range(500).select(F.xxhash64("id").alias("p")).distinct()
    found = simhash.close_pairs(prints, 3)
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_fingerprint_variants_are_made_in_many_tasks(spark):
    found = simhash.close_pairs(spark.range(500), 3)
    assert found.collect()
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_near_copies_share_a_component(docs, empty):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[6]["component_id"] == found[7]["component_id"] == 6
    assert all(found[i]["fingerprint"] == 0 and found[i]["component_id"] == 0 for i in range(4))
    assert simhash.near_duplicates(docs).count() == len(TEXTS) + 1
    kept = simhash.first_of_each(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.select("doc_id").collect()} == {r["component_id"] for r in found.values()}
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_component_stays(spark, docs):
    components = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert simhash.first_of_each(docs).count() == len(components)
    a, b, c = (words(i, 200) for i in (50, 51, 52))
    # made-up deliveries: one sent twice, its key used for another text, and texts without a key
    rows = [(1, a), (1, a), (1, b), (2, b), (None, b), (None, c), (None, c)]
    kept = simhash.first_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)
    assert simhash.first_of_each(docs.limit(0)).count() == 0


def test_packing_keeps_every_id_once(docs, empty):
    coder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = [[*coder.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]
    pieces = packing.pack(docs, length=256).orderBy("sequence_id", "offset").collect()
    got: dict = {}
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        got.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    for p in pieces:
        assert p["offset"] == filled.get(p["sequence_id"], 0) and p["doc_tokens"] == len(ids[p["doc_id"]])
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(sorted(got[i]) == sorted(ids[i] * (2 if i == 6 else 1)) for i in range(len(TEXTS)))
    assert all(got[i] == ids[i] for i in range(len(TEXTS)) if i != 6)
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.95 * 256 * len(filled)
    assert packing.pack(empty).count() == 0


def test_best_cuts_match_all_choices():
    rng = np.random.default_rng(3)
    for _ in range(30):
        at = np.append(0, np.cumsum(rng.integers(1, 10, 14)))
        cost = rng.integers(0, 6, len(at))
        least = [0] + [math.inf] * (len(at) - 1)
        for j in range(1, len(at)):
            least[j] = min(least[i] + 20 - (at[j] - at[i]) + cost[j] for i in range(j) if at[j] - at[i] <= 20)
        cuts = packing.best_cuts(at, cost, 20)
        of = dict(zip(at.tolist(), cost.tolist()))
        assert sum(20 - (b - a) + of[b] for a, b in zip([0, *cuts], cuts)) == least[-1]


def test_byte_pairs_match_and_decode(docs, empty):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(tokenizer_file(bpe.VOCABULARY)), special_tokens={})
    for r in bpe.with_decoded(bpe.with_token_ids(docs)).collect():
        assert r["ids"] == known.encode_ordinary(TEXTS[r["doc_id"]] or "")
        assert bytes(r["decoded"]) == (TEXTS[r["doc_id"]] or "").encode()
    assert bpe.with_decoded(bpe.with_token_ids(empty)).count() == 0


def test_new_words_are_encoded_side_by_side(monkeypatch):
    ranks = read_ranks(tokenizer_file(bpe.VOCABULARY))
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = bpe.BytePairCoder(ranks)
    alone = []
    monkeypatch.setattr(coder, "encode_piece", lambda piece, encode=coder.encode_piece: alone.append(piece) or encode(piece))
    rng = random.Random(4)
    # texts of random letters, made up so that nearly every word is new
    texts = [" ".join("".join(rng.choices("aeinrstßéñ愛.,7'\n", k=rng.randint(1, 14))).strip() or "a" for _ in range(200)) for _ in range(30)]
    texts += [None, "", " a", "a  b", "x \n y", "foo ", "ab" * 60 + " " + "é" * 90]
    found = TextEncoder(coder.encode, coder.encode_words).id_lists(pa.array(texts))
    assert found.to_pylist() == [known.encode_ordinary(t or "") for t in texts]
    assert len(alone) < 200
    assert [b.as_py().decode() for b in coder.decode_lists(found)] == [t or "" for t in texts]


def test_context_limits_match_the_lengths(docs, empty):
    own = sorted(r[0] for r in lengths.with_token_count(docs).select("n_tokens").collect())
    limits = lengths.context_limits(lengths.length_histogram(docs))
    for r in limits.collect():
        n = r["n_tokens"]
        assert (r["longer"], r["kept_tokens"], r["total_tokens"]) == (sum(x > n for x in own), sum(min(x, n) for x in own), sum(own))
        assert math.isclose(r["quantile"], sum(x <= n for x in own) / len(own))
    assert lengths.kept_at(limits, 100).first()[0] == sum(min(x, 100) for x in own)
    assert lengths.kept_at(lengths.context_limits(lengths.length_histogram(empty)), 100).first()[0] == 0


def test_shards_have_equal_sizes_and_gapless_slots(spark):
    rng = random.Random(2)
    # a third of the rows are copies, and one record is far larger than the rest
    rows = [(i, 5 if i % 3 == 0 else rng.getrandbits(40), rng.choice([None, 1, 50, 400])) for i in range(6000)] + [(9999, 77, 20_000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, hash long, bytes long"), ["hash", "doc_id"], "bytes", 8).collect()
    total = sum(r[2] or 0 for r in rows)
    assert sorted(r["doc_id"] for r in placed) == sorted(r[0] for r in rows)
    for s in range(8):
        own = [r for r in placed if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["bytes"] or 0 for r in own) - total / 8) <= 20_400
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, bytes long"), ["doc_id"], "bytes").count() == 0


def test_licences_by_sentence(spark, empty):
    apache, mit = ("\n\n".join([" ".join(rule[:2]), " ".join(rule[2:])]) for _, rule in licences.RULES[:2])
    texts = {
        1: f"Some code.\n{apache}\nMore.",
        2: mit.replace(" ", "\n", 9).upper(),
        3: "lorem\nReleased under the MIT License.\nipsum",
        4: "Licensed under CC BY-NC 4.0. And licensed under the Apache License, Version 2.0.",
        5: "No licence is under discussion here.",
        6: None,
        7: "",
        8: "See the License for the specific language governing permissions and limitations under the License.",
    }
    found = {r["doc_id"]: (r["licences"], r["unmatched"]) for r in licences.licence_scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: (["Apache-2.0"], 0), 2: (["MIT"], 0), 3: (["MIT"], 0), 4: (["CC-BY-NC-4.0"], 0), 8: ([], 1)} | {4: found[4]}
    assert "CC-BY-NC-4.0" in found[4][0]
    assert licences.licence_scan(empty).count() == 0


def test_search_matches_scoring_every_document(docs, empty):
    lists = {i: (t or "").lower().encode().split() for i, t in enumerate(TEXTS)}
    all_docs = [*lists.items(), (6, lists[6])]
    mean = sum(len(w) for _, w in all_docs) / len(all_docs)
    df = Counter(w for _, own in all_docs for w in set(own))
    idf = lambda w: math.log(1 + (len(all_docs) - df[w] + 0.5) / (df[w] + 0.5))
    asked = docs.where("doc_id % 5 = 0").dropDuplicates(["doc_id"])
    found: dict = {}
    for r in search.similar_texts(docs, asked, k=4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["score"])
    for q in range(0, len(TEXTS), 5):
        scores = []
        for i, own in all_docs:
            tf = {w: own.count(w) for w in set(lists[q]) & set(own)}
            score = sum(idf(w) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(own) / mean)) for w, n in tf.items())
            if i != q and score > 0:
                scores.append(score)
        assert np.allclose(found.get(q, []), sorted(scores, reverse=True)[:4], rtol=1e-5)
    # a query from outside the table finds the one document that holds its word
    outside = docs.sparkSession.createDataFrame([(-1, "nowhere 日本語")], "doc_id long, text string")
    assert [r["doc_id"] for r in search.similar_texts(docs, outside).collect()] == [TEXTS.index("中文 日本語 don't  12'll\té")]
    assert search.similar_texts(empty, empty).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    rows = [(b + 0.02 * rng.standard_normal(16)).tolist() for b in base[:10] for _ in range(6)] + base.tolist() + base[:3].tolist() * 20
    table = [(i, v, i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    table += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0], None)]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    label = np.arange(len(rows)) % 2
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in embeddings.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(table)
    assert np.mean([found[i]["n_links"] == n for i, n in enumerate(links)]) > 0.95
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (*range(1000, 1006), 2000))
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_near_vectors_are_found_in_a_dense_label(spark):
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    common = np.eye(1, 64)
    base = unit(4.5 * common + unit(rng.standard_normal((6000, 64))))
    rows = np.concatenate([base, unit(base[:300] + 0.18 * unit(rng.standard_normal((300, 64))))])
    near = rows @ rows.T >= 0.98
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.near_vectors(table).collect()}
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    assert 300 <= len(linked) < 1000
    assert np.mean([found[i] == near[i].sum() - 1 for i in linked]) > 0.99


def test_languages_on_held_out_documents(spark, docs, empty, small_dir):
    table = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet"))
    model = languages.fit(table.where("doc_id % 5 != 0"))
    named = languages.with_language(table.where("doc_id % 5 = 0"), model).select("lang", "language.lang").collect()
    assert np.mean([a == b for a, b in named]) > 0.93
    odd = {r["doc_id"]: r["language"] for r in languages.with_language(docs, model).collect()}
    assert all(odd[i]["lang"] == "und" for i in range(4)) and odd[6]["lang"] != "und"
    assert languages.fit(empty) is None and languages.with_language(docs, None).first()["language"]["lang"] == "und"


def test_word_kernel_equals_a_brute_force_one():
    def vector(word: str) -> Counter:
        marked, found = "^" + word, Counter()
        for at in combinations(range(len(marked)), 4):
            if at[-1] - at[0] < 6:
                found["".join(marked[i] for i in at)] += 0.5 ** (at[-1] - at[0] - 3)
        return found

    def cosine(a: Counter, b: Counter) -> float:
        size = math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
        return sum(v * b[k] for k, v in a.items()) / size if size else 0.0

    known, others = ["banana", "idiot", "garden"], ["bananas", "iddiot", "ardent", "nananana", "at", "idiotic", "garden"]
    expected = [[cosine(vector(a), vector(b)) ** 3 for b in known] for a in others]
    landmarks = toxicity.Landmarks(known)
    assert np.allclose(landmarks.kernel(others), expected, atol=1e-6)
    # a long word counts as its most similar part; marks between letters change nothing
    long = "gardener" * 12 + "idiot"
    parts = [long[at : at + 40] for at in range(0, len(long) - 20, 20)]
    assert np.allclose(landmarks.kernel([long])[0], landmarks.kernel(parts).max(axis=0))
    assert np.allclose(landmarks.kernel(["i.d.i.o.t"])[0, 1], 1)
    assert landmarks.kernel(["", "...", "\ud800"]).sum() == 0


def test_toxicity_on_held_out_documents(spark, docs, empty, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    table, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = toxicity.fit(table.where("doc_id % 5 != 0"), labels)
    scored = toxicity.with_toxicity(table.where("doc_id % 5 = 0").join(labels, "doc_id"), model).select("toxic", "toxicity", "lang").collect()
    assert np.mean([bool(toxic) == (score >= 0.5) for toxic, score, _ in scored]) > 0.97
    for lang in ("de", "en", "es", "fr"):
        assert np.mean([score >= 0.5 for toxic, score, own in scored if toxic and own == lang]) > 0.6, lang
    # made-up sentences: an insult as it is, spelled out, with characters between, and none
    plain, spelled, dotted, clean = model.margins(["the idiot here", "the i d i o t here", "the i.d.i.o.t here", "the garden here"])
    assert plain == spelled == dotted > clean
    assert all(r["toxicity"] < 0.5 for r in toxicity.with_toxicity(docs, model).where("doc_id < 4").collect())
    assert toxicity.fit(empty, labels.limit(0)) is None


def test_search_indexes_a_shard_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.4, 30) % 60) for _ in range(200)]
    asked = [(search.terms(text)[0], 1.0 + search.terms(text)[0] % 7) for text in texts]
    rows = [(0, key, False, text, None, None) for key, text in enumerate(texts)]
    rows += [(0, key, True, None, words, weights) for key, (words, weights) in enumerate(asked)]
    kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.float64()))
    batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "key", "is_query", "text", "terms", "weights"])
    whole = pa.Table.from_batches(search._search(5, 30.0)(iter([batch])))
    sizes, build = [], search.ShardIndex
    monkeypatch.setattr(search, "PART", 300)
    monkeypatch.setattr(search, "ShardIndex", lambda keys, found, mean: sizes.append(sum(len(t) for t, _ in found)) or build(keys, found, mean))
    parts = pa.Table.from_batches(search._search(5, 30.0)(iter([batch])))
    assert len(sizes) > 5 and max(sizes) < 330
    assert parts.equals(whole) and len(whole) == 1000
