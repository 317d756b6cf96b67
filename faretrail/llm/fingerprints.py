"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the `SIZE` smallest 64-bit hashes among a text's runs of five words.
Fingerprints of parts merge into that of the whole, and two of them estimate how alike
two texts are, how much of one lies in the other, and how many different shingles a text
has. Texts of fewer than five words count as one shingle; texts without words have an
empty fingerprint. As a string, a fingerprint is the Base64 form of its sorted hashes.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.text import chunks, hash_runs, spans_of

SIZE = 128
SHINGLE = 5
RUN_BYTES = 2_000_000


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """The SIZE smallest different values, sorted."""
    if len(hashes) > 4 * SIZE:
        # Repeats take room among the smallest, so the cut widens until enough different values are below it.
        cut = 2 * SIZE
        while cut < len(hashes):
            found = np.unique(np.partition(hashes, cut)[:cut])
            if len(found) >= SIZE:
                return found[:SIZE]
            cut *= 4
    return np.unique(hashes)[:SIZE]


def _encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode("ascii")


def _decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def sketches(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text; ASCII letters count as lower case."""
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    # Words joined by single spaces, so that equal words give equal shingles whatever stands between them.
    lines = [b" ".join(p.split()) for p in parts]
    data = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    begins, ends = spans_of(data > 32)
    first = np.searchsorted(begins, np.concatenate([[0], np.cumsum([len(x) + 1 for x in lines])]))
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(lines)), counts)
    full = np.arange(max(0, len(begins) - SHINGLE + 1))
    full = full[owner[full] == owner[full + SHINGLE - 1]]
    hashes = hash_runs(data, begins[full], ends[full + SHINGLE - 1])
    edges = np.searchsorted(owner[full], np.arange(len(lines) + 1))
    out = []
    for i, n in enumerate(counts):
        if n >= SHINGLE:
            out.append(_encode(_sketch(hashes[edges[i] : edges[i + 1]])))
        else:
            out.append(_encode(hash_runs(data, begins[first[i] : first[i] + 1], ends[first[i + 1] - 1 : first[i + 1]])) if n else "")
    return out


def merged(a: str | None, b: str | None) -> str:
    """The fingerprint of two parts taken together."""
    return _encode(np.union1d(_decode(a), _decode(b))[:SIZE])


def resemblance(a: str | None, b: str | None) -> float:
    """Estimated share of shingles that two texts have in common; 1 for two texts without words."""
    if a == b:
        return 1.0
    x, y = _decode(a), _decode(b)
    both = np.union1d(x, y)[:SIZE]
    return float(np.isin(both, np.intersect1d(x, y, assume_unique=True), assume_unique=True).mean()) if len(both) else 1.0


def distinct_shingles(fingerprint: str | None) -> float:
    """Estimated number of different shingles; exact while they fit in the fingerprint."""
    hashes = _decode(fingerprint)
    return float(len(hashes)) if len(hashes) < SIZE else (SIZE - 1) * 2.0**64 / float(hashes[-1])


def containment(a: str | None, b: str | None) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    own = distinct_shingles(a)
    return min(1.0, resemblance(a, b) * distinct_shingles(merged(a, b)) / own) if own else 1.0


def fingerprint_of(text: Column) -> Column:
    """Fingerprint of a text column; null texts count as empty."""
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([s for _, run in chunks(texts) for s in sketches(run)], pa.string())

    return F.arrow_udf(compute, "string").asNondeterministic()(text)


def _estimate(measure, a: Column, b: Column) -> Column:
    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([measure(x.as_py(), y.as_py()) for x, y in zip(left, right, strict=True)], pa.float64())

    return F.arrow_udf(compute, "double")(a, b)


def resemblance_of(a: Column, b: Column) -> Column:
    """`resemblance` of two fingerprint columns."""
    return _estimate(resemblance, a, b)


def containment_of(a: Column, b: Column) -> Column:
    """`containment` of two fingerprint columns."""
    return _estimate(containment, a, b)


def compare_texts(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """`docs` without its texts, but with `fingerprint` of the column `text`, and `<name>_fingerprint` and `near_<name>` for each other text column.

    `others` maps names to text columns. A text that stands in several rows or columns near each other is fingerprinted once. The other
    columns of `docs` must not bear the new names.
    """
    columns = [text, *others.values()]
    kept = [c for c in docs.columns if c not in columns]
    made = ["fingerprint", *[f"{n}_fingerprint" for n in others], *[f"near_{n}" for n in others]]
    if clash := set(kept) & set(made):
        raise ValueError(f"columns to be added exist: {sorted(clash)}")

    def compare(batches):
        for batch in batches:
            texts = [batch.column(c) for c in columns]
            sizes = sum(pc.fill_null(pc.binary_length(t), 0).to_numpy().astype(np.int64) for t in texts)
            run_of = np.cumsum(sizes) // RUN_BYTES
            edges = np.flatnonzero(np.diff(run_of, prepend=-1, append=-1))
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                rows = [[t or "" for t in column.slice(begin, end - begin).to_pylist()] for column in texts]
                different = list(dict.fromkeys(t for column in rows for t in column))
                found = dict(zip(different, sketches(different), strict=True))
                own, *rest = ([found[t] for t in column] for column in rows)
                near = [pa.array([resemblance(a, b) for a, b in zip(own, other, strict=True)], pa.float64()) for other in rest]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(begin, end - begin) for c in kept), *map(pa.array, (own, *rest)), *near], kept + made)

    schema = docs.select(*kept).schema
    for name in made:
        schema = schema.add(name, "double" if name.startswith("near_") else "string")
    return docs.mapInArrow(compare, schema)
