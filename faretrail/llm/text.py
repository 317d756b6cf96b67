"""What the text operators share: folds, Arrow batches cut by size, UTF-8 views."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A fold number that depends on nothing but the document's id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(folds)


def chunks(texts: pa.Array, limit: int = 2_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Split a column into runs of whole texts of about `limit` characters, so memory follows the limit.

    Yields the first row's index and the texts. A single longer text is a run of its own.
    """
    begin, size, run = 0, 0, []
    for i, value in enumerate(texts):
        text = value.as_py()
        n = len(text) if text else 0
        if run and size + n > limit:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(text)
        size += n
    if run:
        yield begin, run


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points in one array, and where each text starts (one bound more than texts)."""
    parts = [t or "" for t in texts]
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(t) for t in parts], dtype=np.int64)])


def sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of `values` between consecutive bounds that cover them all; zero where two bounds are equal."""
    out = np.zeros(len(bounds) - 1)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], dtype=np.float64)
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` labelled documents of each label value 0 and 1, as (doc_id, text, label).

    The choice depends on the ids alone, so it is the same on every run. The chosen ids are bounded by
    `rows`, which is what makes the broadcast safe.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = (
        known.where("label = 1").orderBy(order, "doc_id").limit(rows)
        .unionByName(known.where("label = 0").orderBy(order, "doc_id").limit(rows))
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def logistic_fit(features: np.ndarray, target: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model (last one the constant) by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - target) + ridge * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(len(weights))
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


_ODD = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64, kept for later calls."""
    kept = _POWERS.get(name)
    if kept is None or len(kept) < n:
        steps = np.full(-(-n // (1 << 19)) << 19, base % (1 << 64), np.uint64)
        steps[0] = 1
        kept = _POWERS[name] = np.multiply.accumulate(steps)
    return kept[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run symbols[start:end], the same wherever the run stands. Runs may overlap."""
    n = len(symbols)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _powers("up", _ODD, n), out=total[1:])
    down = _powers("down", pow(_ODD, -1, 1 << 64), n + 1)
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def spans_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes in one array, where each word begins and ends in it, and the number of each text's first word.

    Words are runs of characters other than ASCII white space. There is one number more than texts.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins, ends = spans_of(~((data == 32) | ((data >= 9) & (data <= 13))))
    first = np.searchsorted(begins, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]))
    return data, begins, ends, first


def word_hashes(texts: list[str | None], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the number of each text's first word (one bound more than texts).

    `fold_case` takes A to Z as a to z.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data, begins, ends, first = split_words([p.lower() for p in parts] if fold_case else parts)
    return hash_runs(data, begins, ends), first
