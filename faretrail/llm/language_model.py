"""Perplexity under an interpolated modified Kneser-Ney model of word pairs.

Spark counts every pair of neighbouring words. The counts are stored as sorted arrays of
64-bit hashes in the shared work folder, cut by leading bits into files of bounded size.
Workers map a file into memory only while they look up a run of texts in it, so neither
the driver nor a worker ever holds the model.

A word's probability after another is its discounted share of what followed there, plus
what the discounts left over, dealt by how many different words each word follows. What
that second level's discounts leave is shared equally by all known words and one unknown.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.text import chunks, mix, word_hashes
from faretrail.session import scratch_path

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
BYTES_PER_FILE = 16_000_000
TOKENS_AT_ONCE = 2_000_000
# Numbers kept of every word: how often it occurs, after how many words, before how many, and before how many just once or twice.
COUNT, PRECEDED, FOLLOWED, ONCE, TWICE = range(5)
_PAIRS = "part int, first binary, times binary, second binary, n binary"
_WORDS = "part int, word binary, numbers binary"
_TOTALS = "tokens long, vocabulary long, pairs long, seen_after array<long>, seen_pairs array<long>"


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's hash, that of the token before it, and each text's bounds. A text's last token is its end."""
    words, bounds = word_hashes(texts, fold_case=True)
    tokens = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.concatenate([[START], tokens[:-1]])
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _sums(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where one of each stands, and the sums of each column's values over them."""
    order = np.argsort(keys)
    begins = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    out = np.zeros((len(begins), len(columns)), np.int64)
    for i, values in enumerate(columns if len(keys) else ()):
        out[:, i] = np.add.reduceat(values[order], begins, dtype=np.int64)
    return keys[order[begins]], order[begins], out


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.T.astype("<u4")).tobytes())


def _expand(data: bytes, columns: int = 1) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<u4").reshape(columns, -1).T.astype(np.int64)


def _by_part(keys: np.ndarray, bits: int) -> np.ndarray:
    """Bounds in sorted `keys` of the parts that their leading `bits` make."""
    return np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(keys))


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write a file whole or not at all, so that a task can run twice."""
    own = f"{folder}/.{uuid.uuid4().hex}.npy"
    np.save(own, values)
    os.replace(own, f"{folder}/{name}.npy")


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2, and 3 or more, given how many were seen 1 to 4 times."""
    base = seen[0] / max(1, seen[0] + 2 * seen[1])
    wanted = [k - (k + 1) * base * seen[k] / seen[k - 1] if seen[k - 1] else k / 2 for k in (1, 2, 3)]
    # In tiny corpora the estimates can leave nothing for unseen words.
    return np.array([0, *np.clip(wanted, 0.1, (1, 2, 3))])


@dataclass
class PairModel:
    """Where the arrays are, and the totals over all training texts."""

    folder: str
    bits: int
    tokens: int
    vocabulary: int
    pairs: int
    after_discounts: np.ndarray
    pair_discounts: np.ndarray
    left_over: float  # share of the second level that goes to all words alike

    def _find(self, kind: str, keys: np.ndarray, columns: int) -> np.ndarray:
        """The numbers stored for sorted `keys`; zeros for those not met in training."""
        out = np.zeros((len(keys), columns))
        bounds = _by_part(keys, self.bits)
        for part in np.flatnonzero(np.diff(bounds)):
            wanted, found = keys[bounds[part] : bounds[part + 1]], out[bounds[part] : bounds[part + 1]]
            known = np.load(f"{self.folder}/{kind}-{part}-keys.npy", mmap_mode="r")
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                there = np.flatnonzero(known[at] == wanted)
                found[there] = np.load(f"{self.folder}/{kind}-{part}-numbers.npy", mmap_mode="r")[at[there]]
        return out

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, log10 probability by smoothed word frequency, and by the model."""
        tokens, before, bounds = _tokens(texts)
        words, own = np.unique(np.append(tokens, START), return_inverse=True)
        numbers = self._find("words", words, 5)
        own, history = own[:-1], np.concatenate([own[-1:], own[:-2]])
        history[bounds[:-1]] = history[0]
        keys, pair = np.unique(_key(before, tokens), return_inverse=True)
        seen = self._find("pairs", keys, 1)[pair, 0]

        def kept(count: np.ndarray, discounts: np.ndarray) -> np.ndarray:
            return np.maximum(count - discounts[np.minimum(count, 3).astype(int)], 0)

        after = kept(numbers[:, PRECEDED], self.after_discounts) / max(1, self.pairs) + self.left_over / (self.vocabulary + 1)
        once, twice = numbers[:, ONCE], numbers[:, TWICE]
        left = np.stack([once, twice, numbers[:, FOLLOWED] - once - twice], 1) @ self.pair_discounts[1:]
        total = np.maximum(numbers[:, COUNT], 1)
        chance = kept(seen, self.pair_discounts) / total[history] + np.where(numbers[:, FOLLOWED] > 0, left / total, 1)[history] * after[own]
        count = numbers[own, COUNT]
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        starts = bounds[:-1]
        return (np.diff(bounds), np.add.reduceat((count > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                np.add.reduceat(np.log10(chance), starts))


def _shared_folder(spark: SparkSession) -> str:
    """A new folder for the arrays that every worker opens by the same path."""
    place = urlsplit(scratch_path(spark, "word-pairs"))
    if place.scheme not in ("", "file"):
        raise ValueError("the model is mapped into memory: spark.checkpoint.dir must be a shared file system")
    os.makedirs(place.path)
    return place.path


def train(docs: DataFrame, text: str = "text") -> PairModel:
    """Count all pairs of neighbouring words in `docs`, the start and the end of each text included. Null texts are empty."""
    spark = docs.sparkSession
    folder = _shared_folder(spark)
    source = docs.select(F.col(text).alias("_text"))
    size = source.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    bits = max(1, int(size // BYTES_PER_FILE).bit_length())

    def send(run: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """The distinct pairs of a run of texts and how often each occurs, a row per part."""
        before, tokens = (np.concatenate(c) for c in zip(*run, strict=True))
        keys, at, n = _sums(_key(before, tokens), np.ones(len(tokens), np.uint8))
        first, second, n = before[at], tokens[at], n[:, 0]
        # By part, and in each part by first word, so that each first word travels once.
        order = np.argsort(keys >> np.uint64(64 - bits) << np.uint64(64 - bits) | first >> np.uint64(bits))
        bounds = _by_part(keys, bits)
        first, second, n, rows = first[order], second[order], n[order], []
        for part in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[part], bounds[part + 1])
            begins = np.flatnonzero(np.diff(first[own], prepend=~first[own][:1]))
            rows.append((int(part), first[own][begins].tobytes(), _squeeze(np.diff(begins, append=own.stop - own.start)), second[own].tobytes(), _squeeze(n[own])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 4), strict=True)],
                                          ["part", "first", "times", "second", "n"])

    def count(batches):
        run, size = [], 0
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                tokens, before, _ = _tokens(texts)
                run.append((before, tokens))
                size += len(tokens)
                if size >= TOKENS_AT_ONCE:
                    yield send(run)
                    run, size = [], 0
        if run:
            yield send(run)

    def store_pairs(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        rows = [r for r in zip(*(table.column(c).to_pylist() for c in ("first", "times", "second", "n")), strict=True) if r[0] is not None]
        none = np.zeros(0, np.uint64)
        first = np.concatenate([none, *(np.repeat(np.frombuffer(f, np.uint64), _expand(t)[:, 0]) for f, t, _, _ in rows)])
        second = np.concatenate([none, *(np.frombuffer(s, np.uint64) for _, _, s, _ in rows)])
        n = np.concatenate([np.zeros(0, np.int64), *(_expand(c)[:, 0] for *_, c in rows)])
        keys, at, n = _sums(_key(first, second), n)
        n = n[:, 0]
        _save(folder, f"pairs-{part}-keys", keys)
        _save(folder, f"pairs-{part}-numbers", n[:, None].astype(np.min_scalar_type(n.max(initial=0))))
        if not len(keys):
            return pa.table([[]] * 3, pa.schema([("part", pa.int32()), ("word", pa.binary()), ("numbers", pa.binary())]))
        first, second, one = first[at], second[at], np.ones(len(n), np.uint8)
        leading, _, before = _sums(first, n, one, n == 1, n == 2, n == 3, n == 4)
        following, _, after = _sums(second, n, one)
        # The start of a text is no word, but its count is what all shares after it add up to.
        before[leading != START, 0] = 0
        before, after = np.insert(before, 1, 0, axis=1), np.pad(after, ((0, 0), (0, 5)))
        words, _, numbers = _sums(np.concatenate([leading, following]), *np.concatenate([before, after]).T)
        bounds = _by_part(words, bits)
        parts = [(int(p), slice(bounds[p], bounds[p + 1])) for p in np.flatnonzero(np.diff(bounds))]
        return pa.table({"part": pa.array([p for p, _ in parts], pa.int32()), "word": pa.array([words[s].tobytes() for _, s in parts], pa.binary()),
                         "numbers": pa.array([_squeeze(numbers[s]) for _, s in parts], pa.binary())})

    def store_words(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        rows = [r for r in zip(table.column("word").to_pylist(), table.column("numbers").to_pylist(), strict=True) if r[0] is not None]
        words = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(w, np.uint64) for w, _ in rows)])
        words, _, numbers = _sums(words, *np.concatenate([np.zeros((0, 7), np.int64), *(_expand(n, 7) for _, n in rows)]).T)
        _save(folder, f"words-{part}-keys", words)
        _save(folder, f"words-{part}-numbers", numbers[:, :5].astype(np.min_scalar_type(numbers.max(initial=0))))
        real = words != START
        after = np.bincount(np.minimum(numbers[real, PRECEDED], 5), minlength=6)[1:5]
        return pa.table({"tokens": [int(numbers[real, COUNT].sum())], "vocabulary": [int(real.sum())], "pairs": [int(numbers[:, FOLLOWED].sum())],
                         "seen_after": pa.array([after.tolist()], pa.list_(pa.int64())),
                         "seen_pairs": pa.array([numbers[:, 3:].sum(0).tolist()], pa.list_(pa.int64()))})

    def every_part(sent: DataFrame) -> DataFrame:
        """One more, empty row per part, so that each part gets its files."""
        parts = spark.range(1 << bits).select(F.col("id").cast("int").alias("part"))
        return sent.unionByName(parts, allowMissingColumns=True)

    pairs = every_part(source.mapInArrow(count, _PAIRS)).groupBy("part").applyInArrow(store_pairs, _WORDS)
    totals = every_part(pairs).groupBy("part").applyInArrow(store_words, _TOTALS).agg(
        *[F.sum(c).alias(c) for c in ("tokens", "vocabulary", "pairs")],
        *[F.array(*[F.sum(F.get(c, F.lit(i))) for i in range(4)]).alias(c) for c in ("seen_after", "seen_pairs")]).first()
    after = np.array(totals["seen_after"])
    discounts = _discounts(after)
    taken = discounts[1:] @ [after[0], after[1], totals["vocabulary"] - after[0] - after[1]]
    return PairModel(folder, bits, totals["tokens"], totals["vocabulary"], totals["pairs"], discounts, _discounts(np.array(totals["seen_pairs"])),
                     taken / totals["pairs"] if totals["pairs"] else 1.0)


def score_of(model: PairModel, text: Column) -> Column:
    """A struct column (n_tokens, n_known, base_score, score) for a text column; null texts count as empty.

    Scores are log10 probabilities of the whole text: `base_score` by word frequency alone, `score` by the model.
    Perplexity is 10 ** (-score / n_tokens).
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    def score(texts: pa.Array) -> pa.Array:
        runs = [model.score(run) for _, run in chunks(texts)] or [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*runs, strict=True)], names)

    return F.arrow_udf(score, "n_tokens long, n_known long, base_score double, score double").asNondeterministic()(text)
