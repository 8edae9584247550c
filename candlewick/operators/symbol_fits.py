"""K-means and Gaussian mixtures fitted to every symbol's own points, all symbols at once.

Points lie in blocks. In each round every block is compared with the current
parameters of its symbol, for all starts together, and gives sums; the sums of
a symbol's blocks give its next parameters. A symbol whose points fit in one
block goes through all its rounds within one task, so neither its points nor
its parameters move between rounds. For symbols with more points a round is one
Spark job, whatever their number, and their blocks are spread over tasks. A
symbol that has converged is left alone, so its result doesn't depend on the
others.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.periods import numbered
from candlewick.session import ensure_checkpoint_dir, ship_code

#: Points in a block.
BLOCK = 10_000
#: Tasks per core over which symbols with one block are spread.
TASKS_PER_CORE = 8
#: Added to every variance of a mixture, as features that follow from each other leave none in some direction.
RIDGE = 1e-6
STATE = "symbol string, n long, d int, params binary, scores binary, done boolean"


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, float).tobytes()


def point_blocks(points: DataFrame, size: int = BLOCK) -> DataFrame:
    """Rows ``(symbol, ts, features)`` as blocks ``(symbol, block, n, d, x)`` in time order, checkpointed."""
    ensure_checkpoint_dir(points.sparkSession)
    ship_code(points.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = [np.array(list(rows), float) for rows in b["rows"]]
            yield pd.DataFrame({"symbol": b["symbol"], "block": b["block"], "n": [len(v) for v in x], "d": [v.shape[1] for v in x], "x": [_packed(v) for v in x]})

    dealt = numbered(points.select("symbol", "ts", "features")).withColumn("block", F.floor((F.col("row") - 1) / size))
    rows = dealt.groupBy("symbol", "block").agg(F.array_sort(F.collect_list(F.struct("row", "features")))["features"].alias("rows"))
    return rows.mapInPandas(pack, "symbol string, block long, n long, d int, x binary").checkpoint()


def first_centres(blocks: DataFrame, k: int, starts: int, seed: int) -> DataFrame:
    """For each symbol with at least k points and each start, k of its points drawn at random."""

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        symbol, n, d = rows["symbol"].iloc[0], int(rows["n"].sum()), int(rows["d"].iloc[0])
        rng = np.random.default_rng([seed, zlib.crc32(symbol.encode())])
        drawn = np.array([rng.choice(n, k, replace=False) for _ in range(starts)])
        ends = np.cumsum(rows["n"].to_numpy())
        return pd.DataFrame([(symbol, n, d, int(b), _packed(np.where((drawn >= e - m) & (drawn < e), drawn - (e - m), -1))) for b, m, e in zip(rows["block"], rows["n"], ends)], columns=["symbol", "total", "d", "block", "drawn"])

    sizes = blocks.select("symbol", "block", "n", "d")
    held = sizes.groupBy("symbol").agg(F.sum("n").alias("held")).where(F.col("held") >= k)
    drawn = sizes.join(held, "symbol").select(*sizes.columns).groupBy("symbol").applyInPandas(draw, "symbol string, total long, d int, block long, drawn binary")

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for d, x, at in zip(b["d"], b["x"], b["drawn"]):
                x, at = np.frombuffer(x).reshape(-1, d), np.frombuffer(at).astype(int).reshape(starts, k)
                out.append(_packed(np.where(at[..., None] >= 0, x[at], 0.0)))
            yield pd.DataFrame({"symbol": b["symbol"], "n": b["total"], "d": b["d"], "params": out})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        total = sum(np.frombuffer(p) for p in rows["params"])
        return pd.DataFrame([(first["symbol"], first["n"], first["d"], _packed(total), _packed(np.full(starts, np.inf)), False)], columns=["symbol", "n", "d", "params", "scores", "done"])

    taken = blocks.select("symbol", "block", "x").join(drawn, ["symbol", "block"]).mapInPandas(take, "symbol string, n long, d int, params binary")
    return taken.groupBy("symbol").applyInPandas(gather, STATE)


def _rounds(blocks: DataFrame, state: DataFrame, sums: Callable, update: Callable, starts: int, k: int, most: int) -> DataFrame:
    """Repeat rounds until every symbol is done: ``sums`` of each block, then ``update`` of each symbol's parameters."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            told = [sums(np.frombuffer(x).reshape(-1, d), np.frombuffer(p).reshape(starts, k, -1)) for x, d, p in zip(b["x"], b["d"], b["params"])]
            yield b.drop(columns=["x"]).assign(sums=[_packed(t) for t in told])

    def renewed(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def renew(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("block")
            first = rows.iloc[0]
            total = sum(np.frombuffer(s) for s in rows["sums"]).reshape(starts, k, -1)
            params, scores, done = update(total, np.frombuffer(first["params"]).reshape(starts, k, -1), np.frombuffer(first["scores"]), int(first["n"]), int(first["d"]), last)
            return pd.DataFrame([(first["symbol"], first["n"], first["d"], _packed(params), _packed(scores), bool(done))], columns=["symbol", "n", "d", "params", "scores", "done"])

        return renew

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                x = np.frombuffer(row.x).reshape(-1, row.d)
                params, scores = np.frombuffer(row.params).reshape(starts, k, -1).copy(), np.frombuffer(row.scores).copy()
                for start in range(starts):  # one that has converged needs no more rounds
                    own, done = slice(start, start + 1), row.done
                    for number in range(most):
                        if done:
                            break
                        params[own], scores[own], done = update(sums(x, params[own]), params[own], scores[own], int(row.n), int(row.d), number == most - 1)
                yield pd.DataFrame([(row.symbol, row.n, row.d, _packed(params), _packed(scores), True)], columns=["symbol", "n", "d", "params", "scores", "done"])

    several = blocks.where("block > 0").select("symbol").distinct()
    # a symbol is little data but much work, so symbols are dealt to many tasks
    tasks = TASKS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    alone = blocks.join(several, "symbol", "left_anti").select("symbol", "x").join(state, "symbol").repartition(tasks, "symbol").mapInPandas(finish, STATE)
    blocks = blocks.join(several, "symbol", "left_semi")
    state = alone.unionByName(state.join(several, "symbol", "left_semi")).checkpoint()
    for number in range(most):
        going = state.where("not done")
        if going.isEmpty():
            break
        told = blocks.select("symbol", "block", "x").join(going, "symbol").mapInPandas(compare, f"symbol string, block long, {STATE.partition(', ')[2]}, sums binary")
        state = told.groupBy("symbol").applyInPandas(renewed(number == most - 1), STATE).unionByName(state.where("done")).checkpoint()
    return state


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points to the centres of every start, as (start, point, centre)."""
    return np.maximum((x**2).sum(1)[None, :, None] + (centres**2).sum(2)[:, None, :] - 2 * np.einsum("nd,skd->snk", x, centres), 0.0)


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per start and cluster: points, their cost and their sum."""
    apart = _distances(x, centres)
    mine = apart.argmin(2)[..., None] == np.arange(centres.shape[1])
    return np.concatenate([mine.sum(1)[..., None], np.where(mine, apart, 0.0).sum(1)[..., None], np.einsum("snk,nd->skd", mine.astype(float), x)], axis=2)


def _next_centres(total, centres, scores, n, d, last):
    """The means of the clusters; done when no centre of any start moves."""
    points = total[:, :, :1]
    means = np.where(points > 0, total[:, :, 2:] / np.maximum(points, 1), centres)
    return means, total[:, :, 1].sum(1), np.abs(means - centres).max() < 1e-12


def _log_densities(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Log of weight times density of every component, as (point, component), for one start."""
    d = x.shape[1]
    logs = []
    for p in params:
        root = np.linalg.cholesky(p[1 + d :].reshape(d, d))
        white = (x - p[1 : 1 + d]) @ np.linalg.inv(root).T
        logs.append(np.log(max(p[0], 1e-300)) - 0.5 * (d * np.log(2 * np.pi) + np.einsum("nd,nd->n", white, white)) - np.log(np.diag(root)).sum())
    return np.column_stack(logs)


def _log_sums(logs: np.ndarray) -> np.ndarray:
    top = logs.max(1)
    return top + np.log(np.exp(logs - top[:, None]).sum(1))


def _mixture_sums(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Per start and component: weight, first and second moments of its share in the points, and the log-likelihood."""
    out = []
    for start in params:
        logs = _log_densities(x, start)
        whole = _log_sums(logs)
        share = np.exp(logs - whole[:, None])
        second = np.array([((x * own[:, None]).T @ x).ravel() for own in share.T])
        out.append(np.column_stack([share.sum(0), share.T @ x, second, np.full(len(start), whole.sum())]))
    return np.array(out)


def _next_mixture(total, params, scores, n, d, last, tolerance=1e-3):
    """Weights, means and covariances; a start stops when the log-likelihood per point moves by less than the tolerance."""
    held = np.maximum(total[:, :, :1], 1e-10)
    means = total[:, :, 1 : 1 + d] / held
    spread = (total[:, :, 1 + d : -1] / held).reshape(*held.shape[:2], d, d) - means[..., :, None] * means[..., None, :]
    spread = (spread + spread.swapaxes(2, 3)) / 2 + RIDGE * np.eye(d)
    low = np.linalg.eigvalsh(spread).min(2)
    spread += np.maximum(0.0, RIDGE - low)[..., None, None] * np.eye(d)  # rounding can leave less than the ridge
    reached = -total[:, 0, -1]
    still = (np.abs(reached - scores) < tolerance * n) | last
    new = np.concatenate([held / n, means, spread.reshape(*held.shape[:2], d * d)], axis=2)
    # the likelihood is that of the parameters before this step, so these are kept where a start stops
    return np.where(still[:, None, None], params, new), reached, still.all()


def _best(state: DataFrame, starts: int, k: int, columns: str, unpack: Callable) -> DataFrame:
    """Of each symbol's starts the one with the lowest score."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for symbol, n, d, params, scores in zip(b["symbol"], b["n"], b["d"], b["params"], b["scores"]):
                scores = np.frombuffer(scores)
                rows.append((symbol, n, d, float(scores.min()), *unpack(np.frombuffer(params).reshape(starts, k, -1)[scores.argmin()], d)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in f"symbol string, n long, d int, score double, {columns}".split(", ")])

    return state.mapInPandas(pick, f"symbol string, n long, d int, score double, {columns}")


def fit_kmeans_each(blocks: DataFrame, k: int = 5, starts: int = 10, seed: int = 42, most: int = 300) -> DataFrame:
    """The best of several k-means fits for each symbol with k points or more.

    ``(symbol, n, d, score, centres)``: points, features, inertia and the
    centres in lexicographic order, which numbers the clusters.
    """
    state = _rounds(blocks, first_centres(blocks, k, starts, seed), _cluster_sums, _next_centres, starts, k, most)
    return _best(state, starts, k, "centres array<array<double>>", lambda p, d: [sorted(c.tolist() for c in p)])


def fit_mixture_each(blocks: DataFrame, k: int = 4, starts: int = 10, seed: int = 42, most: int = 100) -> DataFrame:
    """The best of several full-covariance mixture fits for each symbol with k points or more.

    ``(symbol, n, d, score, weights, means, covariances)``; ``score`` is the
    negative log-likelihood of exactly these parameters. Each component starts
    at a random point with unit variances, which suits standardised features.
    """
    first = first_centres(blocks, k, starts, seed)

    def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            wide = []
            for d, p in zip(b["d"], b["params"]):
                unit = np.broadcast_to(np.eye(d).ravel(), (starts, k, d * d))
                wide.append(_packed(np.concatenate([np.full((starts, k, 1), 1 / k), np.frombuffer(p).reshape(starts, k, d), unit], axis=2)))
            yield b.assign(params=wide)

    state = _rounds(blocks, first.mapInPandas(widen, STATE), _mixture_sums, _next_mixture, starts, k, most)
    parts = lambda p, d: (p[:, 0].tolist(), p[:, 1 : 1 + d].tolist(), p[:, 1 + d :].tolist())
    return _best(state, starts, k, "weights array<double>, means array<array<double>>, covariances array<array<double>>", parts)
