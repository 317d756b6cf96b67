"""Toxicity by compression distance.

Two Zstandard dictionaries are built from labelled text, one from toxic and one from ordinary
documents. Each holds what sets its own kind apart, besides the wording that both share. A
text is cut into short windows at word breaks, and each window is compressed with both. It is
shorter under the dictionary of the kind it reads like. How many windows gain how many bytes
on either side goes through a logistic calibration to a score between 0 and 1.

Windows are compressed without entropy coding of literals and with a constant
compressible tail, so a difference in length comes from dictionary matches alone,
not from Zstandard's choice to store short inputs as they are.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.text import labelled_sample, logistic_fit

WINDOW = 48
GRAM = 5
MOST_GAIN = 8
COMMON_GRAMS = 6000
_WINDOWS = re.compile(rb" [^\x00]{0,%d}(?= |\Z)| [^ ]+" % (WINDOW - 1))
_TAIL = b" " + b"\0" * WINDOW


def _plain(text: str | None) -> bytes:
    """Lower-case words, each after one space."""
    words = (text or "").lower().encode("utf-8", "replace").replace(b"\0", b" ").split()
    return b" " + b" ".join(words) if words else b""


def _grams(text: bytes) -> np.ndarray:
    """The code of every run of GRAM bytes. The spaces around a word belong to it, so a word of three letters is a run."""
    data = np.frombuffer(text + b" ", np.uint8).astype(np.uint64)
    n = max(0, len(data) - GRAM + 1)
    code = np.zeros(n, np.uint64)
    for i in range(GRAM):
        code = (code << np.uint64(8)) | data[i : i + n]
    return code


def _document_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(1, np.uint64), *(np.unique(_grams(t)) for t in texts)]), return_counts=True)


def _fragments(texts: list[bytes], codes: np.ndarray) -> bytes:
    """Stretches of `texts` made of the runs in `codes`, until each run is in one; the most frequent stretch last."""
    found: dict[bytes, int] = {}
    for text in texts:
        hits = np.flatnonzero(np.isin(_grams(text), codes))
        for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else []:
            piece = (text + b" ")[run[0] : run[-1] + GRAM]
            found[piece] = found.get(piece, 0) + 1
    chosen, held = [], set()
    for piece in sorted(found, key=lambda p: (-found[p], p)):
        own = set(_grams(piece[:-1] if piece.endswith(b" ") else piece)[: len(piece) - GRAM + 1].tolist())
        if not own <= held:
            chosen.append(piece)
            held |= own
    return b"".join(reversed(chosen))


def _telling(own: list[bytes], other: list[bytes], least: int, times: float) -> np.ndarray:
    """Codes of the runs that tell `own` from `other`.

    A run is telling if at least `least` of the own documents hold it, and `times` as large a share of them as of the others.
    """
    codes, seen = _document_counts(own)
    others, other_seen = _document_counts(other)
    at = np.minimum(np.searchsorted(others, codes), len(others) - 1)
    rate = np.where(others[at] == codes, other_seen[at], 0) + 0.5
    return codes[(codes > 0) & (seen >= least) & (seen / len(own) > times * rate / len(other))]


def _dictionaries(toxic: list[bytes], ordinary: list[bytes], least: int = 5, times: float = 9.0) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary."""
    runs = [_telling(toxic, ordinary, least, times), _telling(ordinary, toxic, least, times)]
    telling = [_fragments(toxic, runs[0]), _fragments(ordinary, runs[1])]
    codes, seen = _document_counts(toxic + ordinary)
    seen[np.isin(codes, np.concatenate(runs))] = 0
    shared = _fragments(toxic + ordinary, codes[np.argsort(-seen, kind="stable")[:COMMON_GRAMS]])
    # Telling wording stands last, as near matches take fewer bytes. The shorter one is filled up, so that shared
    # wording is equally far away in both.
    size = max(map(len, telling)) + 8
    return tuple(shared + b"\1" * (size - len(own) - 8) + b" " * 8 + own for own in telling)


class ToxicityModel:
    """The two dictionaries and the calibration; `weights` is None if there was nothing to learn from."""

    def __init__(self, toxic: bytes, ordinary: bytes, weights: np.ndarray | None = None):
        self.toxic, self.ordinary, self.weights = toxic, ordinary, weights
        self._open = None

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights, "_open": None}

    def _compressors(self):
        if self._open is None:
            reach = max(17, len(self.toxic).bit_length())
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_LAZY2, min_match=GRAM, window_log=reach, hash_log=reach - 1, chain_log=reach - 1,
                search_log=5, write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            self._open = [
                zstandard.ZstdCompressor(compression_params=settings,
                                         dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
                for d in (self.ordinary, self.toxic)
            ]
        return self._open

    def features(self, text: str | None) -> np.ndarray:
        """For each gain from 1 to MOST_GAIN bytes: log of one plus the windows that gain as much or more, and their share.

        First the gains under the toxic dictionary, then those under the ordinary one.
        """
        ordinary, toxic = self._compressors()
        windows = [w + _TAIL for w in _WINDOWS.findall(_plain(text))]
        gains = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], np.int64)
        found = []
        for side in (gains, -gains):
            counts = np.bincount(np.clip(side, 0, MOST_GAIN), minlength=MOST_GAIN + 1)[:0:-1].cumsum()[::-1]
            found += [np.log1p(counts), counts / max(1, len(windows))]
        return np.concatenate(found)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        x = np.array([self.features(t) for t in texts]).reshape(len(texts), 4 * MOST_GAIN)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> ToxicityModel:
    """Learn from at most `rows` documents of each label (`labels`: doc_id, toxic 0 or 1; nulls are left out).

    One half of them gives the dictionaries, the other the calibration. Repeated texts count once, with the label of the least doc_id.
    """
    known = labelled_sample(docs, labels, "toxic", rows).where("text is not null")
    sample = known.groupBy("text").agg(F.min(F.struct("doc_id", "label")).alias("_least")).select("_least.*", "text").toPandas()
    sample = sample.sort_values("doc_id")
    halves = [sample.iloc[i::2] for i in (0, 1)]
    texts = {v: [_plain(t) for t in halves[0]["text"][halves[0]["label"] == v]] for v in (0, 1)}
    if not texts[0] or not texts[1] or halves[1]["label"].nunique() < 2:
        return ToxicityModel(b"", b"")
    model = ToxicityModel(*_dictionaries(texts[1], texts[0]))
    x = np.array([model.features(t) for t in halves[1]["text"]])
    model.weights = logistic_fit(x, halves[1]["label"].to_numpy(float), ridge=0.1)
    return model


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score of a text column, 0 to 1; null and empty texts are scored as a text without any window."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores([t.as_py() for t in texts]), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
