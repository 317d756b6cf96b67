"""Remove passages that occur earlier in the corpus, word for word, with suffix trees.

A passage of `window` words repeats if two suffixes of the corpus begin with it: they then
share a node of the suffix tree that lies at least `window` words deep. The tree is built in
parts that fit in memory, each of the suffixes with a common prefix.

Suffixes are parted where their window holds the word of least hash, its anchor. The prefix
begins there: one word, or if that is too frequent four words and the window's word of
greatest hash. Equal windows share all of these, and neighbouring ones mostly do. So
neighbours travel together as one stretch of text, and a repeated passage is found in a few
parts of the tree, not in one for each of its words.

Repeats within one batch of documents are settled by a tree of that batch, so a passage that
a third of all documents share travels once per batch.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.llm.text import chunks, hash_runs, mix, split_words

GROUP_WINDOWS = 1_000_000
BINS = 4096
PREFIX = 4
_GROUP_SCHEMA = "group int, docs binary, starts binary, counts binary, words binary"


class _Suffixes:
    """The suffixes of a run of texts that are at least `window` words long, and the prefix that parts them."""

    def __init__(self, texts: list[str | None], window: int):
        self.data, self.begins, self.ends, first = split_words([(t or "").encode("utf-8", "replace") for t in texts])
        self.words = hash_runs(self.data, self.begins, self.ends)
        n = len(self.words)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        at = np.arange(max(0, n - window + 1))
        self.at = at[owner[at] == owner[at + window - 1]]
        self.row = owner[self.at]
        self.start = self.at - first[self.row]
        # The anchor's own hash stands in the upper half, that of the words from it on in the lower.
        prefix, places = min(PREFIX, window), np.arange(n)
        longer = hash_runs(self.words, places, np.minimum(places + prefix, n))
        anchors = (mix(self.words) & np.uint64(0xFFFFFFFF00000000)) | (longer >> np.uint64(32))
        self.anchor = _over_windows(np.minimum, anchors, window - prefix + 1)[self.at]
        self.bin = (mix(self.anchor >> np.uint64(32)) % np.uint64(BINS)).astype(np.int64)

    def part(self, split: np.ndarray, window: int) -> np.ndarray:
        """Which of its bin's parts each suffix belongs to."""
        greatest = _over_windows(np.maximum, self.words, window)[self.at]
        return (mix(self.anchor ^ mix(greatest)) % split[self.bin].astype(np.uint64)).astype(np.int64)


def _over_windows(choose: np.ufunc, words: np.ndarray, window: int) -> np.ndarray:
    """The least or greatest of every `window` neighbours."""
    reach = 1
    while reach < window <= len(words):
        step = min(reach, window - reach)
        words = choose(words[:-step], words[step:])
        reach += step
    return words


def _deep_nodes(words: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share a node `window` words deep with another one, node by node, and the number of each one's node.

    The tree grows from the root: each step parts the suffixes of a node by their next words. A suffix alone in its node
    is a leaf and repeats nothing, so it is left out of the next step.
    """
    suffixes, node, depth = np.arange(len(at)), np.zeros(len(at), np.uint64), 0
    while depth < window:
        below = min(window, max(PREFIX, 2 * depth))
        edge = mix(node + hash_runs(words, at[suffixes] + depth, at[suffixes] + below))
        order = np.argsort(edge)
        new = np.diff(edge[order], prepend=~edge[order[:1]]) != 0
        shared = ~(new & np.append(new[1:], True)) if len(new) else new
        suffixes, node, depth = suffixes[order[shared]], np.cumsum(new[shared]).astype(np.uint64), below
    return suffixes, node


def _repeated(words: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each deep node's suffixes, those that start later than the earliest; and all but one of the earliest.

    The earliest is there more than once if a row is repeated: that is the same place, not a repeat of it.
    """
    suffixes, node = _deep_nodes(words, at, window)
    order = np.lexsort((start[suffixes], doc[suffixes], node))
    suffixes, node = suffixes[order], node[order]
    new = np.diff(node, prepend=~node[:1]) != 0
    earliest = suffixes[new][np.cumsum(new) - 1]
    later = (doc[suffixes] != doc[earliest]) | (start[suffixes] != start[earliest])
    return suffixes[later], suffixes[~new]


def _passages(doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and end of the longest passages that the repeated windows make up."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(start) > 1), [True]])) if len(doc) else np.zeros(1, np.int64)
    return doc[edges[:-1]], start[edges[:-1]], start[edges[1:] - 1] + window


def _squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, byte by byte."""
    steps = np.diff(values.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(steps.T).tobytes())


def _expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64)[:, 0])


def _groups(docs: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each bin of prefixes, its first group and its number of groups; and the number of all groups."""
    def count(batches):
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                total += np.bincount(_Suffixes(texts, window).bin, minlength=BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bin", "n"])

    counts = np.zeros(BINS, np.int64)
    for row in docs.select("_text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        counts[row["bin"]] = row["n"]
    split = np.maximum(1, -(-counts // GROUP_WINDOWS))
    first, group, filled = np.zeros(BINS, np.int64), 0, 0
    for b in range(BINS):
        if filled and (split[b] > 1 or filled + counts[b] > GROUP_WINDOWS):
            group, filled = group + 1, 0
        first[b] = group
        if split[b] > 1:
            group += split[b]
        else:
            filled += counts[b]
    return first, split, int(group) + 1


def _hashes(stretches: list[bytes], limit: int = 2_000_000) -> np.ndarray:
    """Hashes of all words, taken from about `limit` bytes at a time."""
    found, run, size = [], [], 0
    for packed in stretches:
        run.append(zstandard.ZstdDecompressor().decompress(packed))
        size += len(run[-1])
        if size >= limit:
            found.append(hash_runs(*split_words(run)[:3]))
            run, size = [], 0
    return np.concatenate([*found, hash_runs(*split_words(run)[:3])])


def repeated_passages(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, begins, ends) with the word numbers between which each window also starts earlier; several rows per document.

    Earlier means in a document with a smaller id, or before in the same one; a repeated row is the same document. `doc_id` is
    a whole number; `begins` and `ends` are binary, little-endian unsigned 32-bit. Passages of several rows may overlap.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("_doc"), F.col(text).alias("_text"))
    first, split, groups = _groups(source, window)

    def part_suffixes(batches):
        """Send stretches of text to the groups of their prefixes; what repeats here is settled."""
        turn, packer = 0, zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for begin, texts in chunks(batch.column(1)):
                found = _Suffixes(texts, window)
                doc = batch.column(0).slice(begin, len(texts)).to_numpy()[found.row]
                later, spare = _repeated(found.words, found.at, doc, found.start, window)
                rows = []
                if len(later):
                    turn += 1
                    rows.append((turn % groups, *map(_squeeze, _passages(doc[later], found.start[later], window)), None))
                stays = np.ones(len(doc), bool)
                stays[spare] = False
                group = first[found.bin] + found.part(split, window)
                order = np.flatnonzero(stays)
                order = order[np.argsort(group[order], kind="stable")]
                group, at, row = group[order], found.at[order], found.row[order]
                cuts = np.flatnonzero(np.concatenate([[True], (np.diff(group) != 0) | (np.diff(at) != 1) | (np.diff(row) != 0), [True]]))
                if len(order):
                    heads, counts = order[cuts[:-1]], np.diff(cuts)
                    lows, highs = found.begins[at[cuts[:-1]]], found.ends[at[cuts[1:] - 1] + window - 1]
                    data, own = found.data.tobytes(), group[cuts[:-1]]
                    edges = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
                    for a, b in zip(edges[:-1], edges[1:], strict=True):
                        words = b"\n".join([data[i:j] for i, j in zip(lows[a:b].tolist(), highs[a:b].tolist(), strict=True)])
                        rows.append((int(own[a]), _squeeze(doc[heads[a:b]]), _squeeze(found.start[heads[a:b]]), _squeeze(counts[a:b]),
                                     packer.compress(words)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 4), strict=True)],
                        ["group", "docs", "starts", "counts", "words"])

    def search_tree(table: pa.Table) -> pa.Table:
        """The repeated passages of one part of the tree, with what was settled before, by document."""
        rows = list(zip(*(table.column(c).to_pylist() for c in ("docs", "starts", "counts", "words")), strict=True))
        passages = [tuple(map(_expand, r[:3])) for r in rows if r[3] is None]
        sent = [r for r in rows if r[3] is not None]
        if sent:
            doc, start, counts = (np.concatenate([_expand(r[i]) for r in sent]) for i in range(3))
            words = _hashes([r[3] for r in sent])
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.repeat(np.cumsum(counts + window - 1) - (counts + window - 1), counts) + nth
            doc, start = np.repeat(doc, counts), np.repeat(start, counts) + nth
            later, _ = _repeated(words, at, doc, start, window)
            passages.append(_passages(doc[later], start[later], window))
        doc, begin, end = (np.concatenate(c) for c in zip(*passages, strict=True))
        order = np.argsort(doc, kind="stable")
        doc, begin, end = doc[order], begin[order].astype("<u4"), end[order].astype("<u4")
        edges = np.append(np.flatnonzero(np.diff(doc, prepend=~doc[:1])), len(doc))
        cut = list(zip(edges[:-1], edges[1:], strict=True))
        return pa.table({"doc": pa.array(doc[edges[:-1]], pa.int64()), "begins": pa.array([begin[a:b].tobytes() for a, b in cut], pa.binary()),
                         "ends": pa.array([end[a:b].tobytes() for a, b in cut], pa.binary())})

    return source.mapInArrow(part_suffixes, _GROUP_SCHEMA).groupBy("group").applyInArrow(search_tree, "doc long, begins binary, ends binary")


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_removed, kept_text, kept_sha256.

    Words are runs of characters other than ASCII white space, compared as they are. Each word under a window that also
    starts earlier is removed; the rest is joined by single spaces. Null texts have no words.
    """
    found = repeated_passages(docs, window, doc_id, text).groupBy("doc").agg(
        F.collect_list("begins").alias("_begins"), F.collect_list("ends").alias("_ends"))
    joined = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).join(found, F.col("_doc") == F.col("doc"), "left")

    def keep(batches):
        for batch in batches:
            rows = []
            for value, lists, upto in zip(*batch.columns[1:], strict=True):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                stay = words
                if lists.is_valid:
                    begins, ends = (np.bincount(np.frombuffer(b"".join(c.as_py()), "<u4"), minlength=len(words) + 1) for c in (lists, upto))
                    stay = list(compress(words, (np.cumsum(begins - ends) == 0).tolist()))
                line = b" ".join(stay)
                rows.append((len(words), len(words) - len(stay), line.decode("utf-8"), hashlib.sha256(line).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]],
                [doc_id, "n_words", "n_removed", "kept_text", "kept_sha256"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return joined.select("_doc", "_text", "_begins", "_ends").mapInArrow(
        keep, f"`{doc_id}` {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string")
