"""Language identification with one character language model per language.

Every language gets an interpolated Kneser-Ney model over runs of four
characters. Letters and the marks that belong to them are folded to lower case, each with a
64-bit code of its own; everything else is a word break. A run is known by a 64-bit hash, and
the tables are sorted hash arrays that grow with what the corpus holds.

A document goes to the language whose model gives the lowest cross-entropy per
character. A document whose best cross-entropy is far above what the language's
own training documents show is rejected.

Counting and calibration run over all training documents as Spark aggregations; only the
distinct runs and a limit per language reach the driver. Scoring is a column expression, so it
adds no shuffle.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.text import chunks, code_points, mix, sum_between

UNDETERMINED = "und"
ORDER = 4
DISCOUNT = 0.75
# A run's hash is its last letter's code plus _STEP times the hash of the run before it.
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
RUN_CHARACTERS = 700_000  # takes about 30 MB
_RUNS = [f"run{k}" for k in range(1, ORDER + 1)]


@lru_cache(maxsize=1)
def _letter_codes() -> tuple[np.ndarray, np.ndarray]:
    """The code of every code point, 0 for a word break, else the same for upper and lower case only; and which are letters, not marks."""
    folded = np.zeros(0x110000, np.uint64)
    letters = np.zeros(0x110000, bool)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            letters[point] = True
            folded[point] = ord(char.lower()[0])
        elif unicodedata.category(char) in ("Mn", "Mc") and not (0xFE00 <= point <= 0xFE0F or point >= 0xE0100):
            folded[point] = point  # vowel signs and accents, but not the selectors that follow symbols
    return mix(folded), letters


def _windows(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the runs of 1 to ORDER symbols that end at each symbol, their bounds per text, and each text's number of letters.

    Runs of word breaks count as one. Each text is preceded by breaks, so its first letter
    has a full history; a run never reaches into the text before it.
    """
    points, bounds = code_points([f"\n{t}\n" if t else "\n\n" for t in texts])
    table, letters = _letter_codes()
    codes = table[points]
    inside = codes > 0
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    kept = np.concatenate([[0], np.cumsum(sum_between(keep, bounds), dtype=np.int64)])
    codes = codes[keep]
    starts = kept[:-1][kept[:-1] < len(codes)]
    runs = [codes]
    for _ in range(1, ORDER):
        longer = np.zeros_like(codes)
        np.multiply(runs[-1][:-1], np.uint64(_STEP), out=longer[1:])
        longer[starts] = 0
        longer += codes
        runs.append(longer)
    return runs, kept, sum_between(letters[points], bounds)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value stands, in the values' order, and how often it occurs."""
    order = np.argsort(values)
    ordered = values[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]]))
    return order[first], np.diff(np.append(first, len(ordered)))


class CharacterModels:
    """Kneser-Ney models of several languages over the same runs."""

    def __init__(self, languages: list[str], counts: dict[str, tuple[list[np.ndarray], np.ndarray]]):
        """`counts`: per language, the distinct runs as `_windows` gives them and how often each occurs."""
        self.languages = languages
        self.levels = {name: self._levels(*counts[name]) for name in languages}
        self.limits = np.full(len(languages), np.inf)
        runs = [np.concatenate([np.zeros(0, np.uint64), *(counts[name][0][k] for name in languages)]) for k in range(ORDER)]
        at, _ = _distinct(runs[-1])
        runs = [r[at] for r in runs]
        self.symbols = len(np.unique(runs[0])) + 1
        self.hashes = np.append(runs[-1], np.uint64(2**64 - 1))  # the end stops every search
        self.table = [np.append(self._bits(name, runs), np.float32(0)) for name in languages]
        self.begins = None

    @staticmethod
    def _levels(runs: list[np.ndarray], counts: np.ndarray) -> list[tuple]:
        """For each order from ORDER to 1: runs and counts, histories with their totals and followers."""
        levels, weight = [], counts.astype(np.float64)
        for order in range(ORDER, 0, -1):
            history, which, followers = np.unique((runs[order - 1] - runs[0]) * _BACK, return_inverse=True, return_counts=True)
            by_hash = np.argsort(runs[order - 1])
            levels.append((runs[order - 1][by_hash], weight[by_hash], history, np.bincount(which, weight), followers))
            if order > 1:
                # A lower order counts the different symbols seen before a run, not how often the run occurs.
                at, seen = _distinct(runs[order - 2])
                runs, weight = [r[at] for r in runs], seen.astype(np.float64)
        return levels

    def _bits(self, name: str, runs: list[np.ndarray]) -> np.ndarray:
        """Bits that each run's last symbol takes after the others, under one language."""
        chance = np.full(len(runs[0]), 1.0 / self.symbols)
        for order in range(1, ORDER + 1):
            known, weight, history, total, followers = self.levels[name][ORDER - order]
            own = runs[order - 1]
            before = (own - runs[0]) * _BACK
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            count = np.where(known[at] == own, weight[at], 0.0)
            h = np.minimum(np.searchsorted(history, before), len(history) - 1)
            seen = history[h] == before
            mixed = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * followers[h] * chance) / total[h]
            chance = np.where(seen, mixed, chance)
        return -np.log2(chance).astype(np.float32)

    def _places(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place among the sorted ones, and which of `wanted` are not there.

        Hashes are spread evenly, so their leading bits lead to within a few places.
        """
        leading = np.uint64(64 - (2 * len(self.hashes)).bit_length())
        if self.begins is None:  # once per process
            self.begins = np.searchsorted(self.hashes, np.arange(1 << (64 - int(leading)), dtype=np.uint64) << leading).astype(np.int32)
        at = self.begins[wanted >> leading]
        there = self.hashes[at]
        behind = np.flatnonzero(there < wanted)
        while len(behind):
            at[behind] += 1
            there[behind] = self.hashes[at[behind]]
            behind = behind[there[behind] < wanted[behind]]
        return at, np.flatnonzero((there != wanted) | (at == len(self.hashes) - 1))

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of each text under each language, and the texts' numbers of letters."""
        runs, bounds, letters = _windows(texts)
        at, new = self._places(runs[-1])
        unseen = [r[new] for r in runs]
        out = np.zeros((len(texts), len(self.languages)))
        for i, name in enumerate(self.languages):
            bits = self.table[i][at]
            bits[new] = self._bits(name, unseen)
            out[:, i] = sum_between(bits, bounds)
        return out / np.maximum(np.diff(bounds), 1)[:, None], letters

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its share of the likelihood per character (0 to 1), and whether the text is accepted."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        share = 1.0 / np.exp2((lowest[:, None] - entropy) * 8).sum(1)
        known = letters > 0
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return names, np.where(known, share, 0.0), known & (lowest <= self.limits[best])


def _count_runs(batches):
    for batch in batches:
        langs = batch.column(0)
        for begin, texts in chunks(batch.column(1), RUN_CHARACTERS):
            names = langs.slice(begin, len(texts)).to_pylist()
            order = sorted(range(len(texts)), key=names.__getitem__)
            runs, bounds, _ = _windows([texts[i] for i in order])
            ends = {names[i]: bounds[n + 1] for n, i in enumerate(order)}
            start = 0
            for name, end in ends.items():
                at, counts = _distinct(runs[-1][start:end])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(at), pa.string()), *[pa.array(r[start:end][at].view(np.int64)) for r in runs], pa.array(counts)],
                    ["lang", *_RUNS, "n"],
                )
                start = end


def _limits(rows: DataFrame, models: CharacterModels, share: float, letters: int = 100) -> dict[str, float]:
    """Per language, the cross-entropy that `share` of its documents stay within.

    Short texts vary more, so those under `letters` letters count only for a language without longer ones.
    """
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def own_entropy(batches):
        place = {name: i for i, name in enumerate(shared.value.languages)}
        for batch in batches:
            for begin, texts in chunks(batch.column(1), RUN_CHARACTERS):
                langs = batch.column(0).slice(begin, len(texts))
                entropy, size = shared.value.entropies(texts)
                # A language whose texts hold no letter has no model.
                own = entropy[np.arange(len(texts)), [place.get(n, 0) for n in langs.to_pylist()]]
                yield pa.RecordBatch.from_arrays([langs, pa.array(own), pa.array(size)], ["lang", "entropy", "letters"])

    def within(least: int) -> Column:
        return F.percentile_approx(F.when(F.col("letters") >= least, F.col("entropy")), share)

    judged = rows.mapInArrow(own_entropy, "lang string, entropy double, letters double")
    return dict(judged.groupBy("lang").agg(F.coalesce(within(letters), within(1))).collect())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", share: float = 0.99, slack: float = 1.25) -> CharacterModels:
    """Learn a model for each language of `labelled`; rows with a null language are left out.

    Counts and limits cover every row. The rejection limit of a language is `slack` times the
    cross-entropy that `share` of its documents stay within.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    schema = ", ".join(f"{c} long" for c in (*_RUNS, "n"))
    counted = rows.mapInArrow(_count_runs, f"lang string, {schema}").groupBy("lang", *_RUNS).agg(F.sum("n").alias("n")).toPandas()
    counts = {str(k): ([g[r].to_numpy().view(np.uint64) for r in _RUNS], g["n"].to_numpy()) for k, g in counted.groupby("lang")}
    models = CharacterModels(sorted(counts), counts)
    if models.languages:
        found = _limits(rows, models, share)
        models.limits = np.array([slack * found[name] for name in models.languages])
    return models


def language_of(spark: SparkSession, models: CharacterModels, text: Column) -> Column:
    """A struct column (lang_pred, score, accepted) for a text column.

    Null texts and texts without a letter give `und`, score 0 and accepted false.
    """
    models.begins = None
    shared = spark.sparkContext.broadcast(models)

    def judge(texts: pa.Array) -> pa.Array:
        names, scores, accepted = [], [], []
        for _, run in chunks(texts, RUN_CHARACTERS):
            n, s, a = shared.value.judge(run)
            names += n
            scores.append(s)
            accepted.append(a)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)])),
             pa.array(np.concatenate([*accepted, np.zeros(0, bool)]))],
            ["lang_pred", "score", "accepted"],
        )

    # Nondeterministic in Spark's sense only: it keeps the planner from running the model once per use.
    return F.arrow_udf(judge, "lang_pred string, score double, accepted boolean").asNondeterministic()(text)


def identify(docs: DataFrame, models: CharacterModels, text: str = "text", into: str = "language") -> DataFrame:
    """`docs` with a struct column `into`: lang_pred, score, accepted. All rows and columns stay."""
    return docs.withColumn(into, language_of(docs.sparkSession, models, F.col(text)))
