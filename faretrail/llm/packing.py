"""Pack tokenized documents into sequences of a fixed length with little padding.

Lengths are whole numbers up to the sequence length, so the job is planned on their
histogram, a table of one size whatever the corpus holds:

1. Long pieces are put in groups of equal count, and each length is rounded up to the
   longest of its group. That leaves few sizes.
2. Configurations of these sizes, each filling a sequence as well as what is left
   allows, are found one after the other and used as often as the counts permit.
3. Real lengths take the places of the rounded ones, which frees some room.
4. Short pieces go, longest first, where the least room remains that still holds them.

The plan lists patterns of lengths with their numbers of sequences. Every piece then
finds its sequence and place from its own number among the pieces of its length, which
is counted per partition. Nothing but the histogram reaches the driver.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.llm.text import chunks
from faretrail.session import scratch_path

# Texts are cut only where byte-level tokenizers cut them before they merge anything: before a space that a visible
# character follows, after a word of plain letters, and after a single line break before such a word.
_SPACED_WORD = re.compile(r" \S[^ ]*")
_CACHE_ENTRIES = 1_000_000  # about 300 MB in every worker
_WORDS_AT_ONCE = 128
_TEXTS_AT_ONCE = 100
_CHARACTERS_AT_ONCE = 4_000_000
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_VISIBLE = np.array([32 < b < 127 for b in range(256)])
_ENDS_WORD = np.array([b < 128 and chr(b) != "'" for b in range(256)]) & ~_LETTER


def _white_starts() -> np.ndarray:
    """Whether white space stands first in three bytes of UTF-8, read as one number."""
    white = np.zeros(1 << 24, bool)
    for char in filter(str.isspace, map(chr, range(0x3001))):
        code = char.encode()
        first = int.from_bytes(code.ljust(3, b"\0"))
        white[first : first + 256 ** (3 - len(code))] = True
    return white


class _Encoder:
    """Token ids of texts as little-endian 32-bit numbers, remembering those of each word with the space before it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.white = _white_starts()
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or rb"(?!)")
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()  # words met a second time, noted once the memory is half full
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a space as this letter.
        self.begins_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_with_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        # What the tokenizer returns takes far more memory than the ids, so it is asked for a part at a time.
        parts = (texts[i : i + _TEXTS_AT_ONCE] for i in range(0, len(texts), _TEXTS_AT_ONCE))
        return [np.array(e.ids, "<u4").tobytes() for part in parts
                for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word.

        Many words are encoded as one text, which is then cut where a token begins with a space. Words that hold
        other spaces or begin without one, and runs that give another number of cuts than words, are encoded word by word.
        """
        plain, single, out = [], [], {}
        for word in words:
            (plain if _SPACED_WORD.fullmatch(word) else single).append(word)
        runs = [plain[i : i + _WORDS_AT_ONCE] for i in range(0, len(plain), _WORDS_AT_ONCE)]
        for run, ids in zip(runs, self._encode(["".join(run) for run in runs]), strict=True):
            cuts = (4 * np.flatnonzero(self.begins_with_space[np.frombuffer(ids, "<u4")])).tolist()
            if len(cuts) == len(run):
                out.update(zip(run, [ids[a:b] for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)], strict=True))
            else:
                single += run
        out.update(zip(single, self._encode(single), strict=True))
        return out

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, each with the space before it, and the number of each text's first (one more than texts)."""
        parts = [t.encode() for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
        joined = b"".join([*parts, b"\0\0\0"])
        data = np.frombuffer(joined, np.uint8)
        spaces, breaks = np.flatnonzero(data == 32), np.flatnonzero(data == 10)
        after = (data[spaces + 1].astype(np.int32) << 16) + (data[spaces + 2].astype(np.int32) << 8) + data[spaces + 3]
        begins = np.zeros(len(data), bool)
        begins[spaces[~self.white[after]]] = True
        begins[bounds[1:] - 1] = False  # a space that ends its text belongs to the white space before it
        begins[1:] |= _LETTER[data[:-1]] & _ENDS_WORD[data[1:]]
        begins[breaks[_VISIBLE[data[breaks - 1]] & _LETTER[data[breaks + 1]]] + 1] = True
        for token in self.added.finditer(joined):
            begins[max(token.start() - 1, 0) : token.end()] = False
        begins[bounds] = True
        starts = np.flatnonzero(begins[: len(data) - 2])
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return words, np.searchsorted(starts, bounds)

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those not remembered are encoded together."""
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if len(self.known) > _CACHE_ENTRIES // 2:
            self.again.update(compress(words, found))
        if not new:
            return found
        if len(self.known) + len(new) > _CACHE_ENTRIES:
            # Words met once are the most and the least useful.
            kept = self.again if len(self.again) < _CACHE_ENTRIES // 2 else compress(words, found)
            self.known = {w: self.known[w] for w in kept}
            self.again = set()
        encoded = self._encode_words(new)
        self.known.update(encoded)
        return [encoded[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Every distinct word is looked up once, however often the texts hold it."""
        words, first = self._split(texts)
        coded = words.dictionary_encode()
        distinct = self._ids_of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        joined = pa.array(distinct, pa.large_binary()).take(coded.indices)
        if not len(joined):
            return [b""] * len(texts)
        _, offsets, data = joined.buffers()
        stops = np.frombuffer(offsets, np.int64)[first].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(stops, stops[1:])]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder per worker process, so that tasks share what it remembers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 2,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as pieces of at most `length` tokens: doc_id, piece, start, length, ids.

    A document is its text's token ids and `end_id`; null texts count as empty. Only longer documents are cut, so that
    all pieces but the first are full. `ids` is binary, little-endian unsigned 32-bit. `tokenizer` is the path of a
    byte-level tokenizer file on every machine, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = _encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            for begin, texts in chunks(batch.column(1), _CHARACTERS_AT_ONCE):
                rows = []
                for key, ids in zip(batch.column(0).slice(begin, len(texts)).to_pylist(), encoder.ids([t or "" for t in texts]), strict=True):
                    ids += end
                    total = len(ids) // 4
                    stops = range((total - 1) % length + 1, total + 1, length)
                    for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                        rows.append((key, piece, start, stop - start, ids[4 * start : 4 * stop]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 [doc_id, "piece", "start", "length", "ids"])

    return docs.select(doc_id, text).mapInArrow(cut, f"`{doc_id}` {kind}, piece int, start long, length long, ids binary")


def _configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill `capacity` with `sizes` (largest first), and how often to use each, until `counts` are used up.

    Each way holds the largest size left, which is the hardest to place, and the others that fill the rest best.
    """
    left, out = counts.copy(), []
    while left.any():
        use = np.zeros(len(sizes), np.int64)
        largest = np.flatnonzero(left)[0]
        use[largest] = 1
        room = int(capacity - sizes[largest])
        # For each sum up to the room, the size that completed it first; sizes are tried from large to small.
        completed = np.full(room + 1, -1, np.int64)
        reached = np.zeros(room + 1, bool)
        reached[0] = True
        for i in np.flatnonzero((left - use > 0) & (sizes <= room)):
            for _ in range(min(int(left[i] - use[i]), room // int(sizes[i]))):
                more = np.zeros(room + 1, bool)
                more[sizes[i] :] = reached[: room + 1 - sizes[i]]
                more &= ~reached
                if not more.any():
                    break
                completed[more] = i
                reached |= more
            if reached[room]:
                break
        at = int(np.flatnonzero(reached)[-1])
        while at:
            use[completed[at]] += 1
            at -= int(sizes[completed[at]])
        times = int((left[use > 0] // use[use > 0]).min())
        out.append((use, times))
        left -= use * times
    return out


def plan(histogram: np.ndarray, capacity: int, groups: tuple[int, ...] = (64, 256, 1024)) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each. `histogram[n]` counts the pieces of length n.

    Few groups give more choice, many round less; each number in `groups` is tried and the shortest plan wins.
    """
    return min((_plan(histogram, capacity, n) for n in groups), key=lambda patterns: sum(times for _, times in patterns))


def _plan(histogram: np.ndarray, capacity: int, groups: int, short: int | None = None) -> list[tuple[list[int], int]]:
    short = capacity // 4 if short is None else short
    lengths = np.arange(capacity, short, -1)
    lengths = lengths[histogram[lengths] > 0]
    patterns: list[tuple[list[int], int]] = []
    if len(lengths):
        before = np.cumsum(histogram[lengths]) - histogram[lengths]
        group = before * groups // histogram[lengths].sum()
        firsts = np.flatnonzero(np.diff(group, prepend=-1))
        sizes, counts = lengths[firsts], np.add.reduceat(histogram[lengths], firsts)
        # The real lengths of each group, longest first, as they are taken.
        waiting = [[[int(n), int(histogram[n])] for n in part] for part in np.split(lengths, firsts[1:])]
        for use, times in _configurations(sizes, counts, capacity):
            slots = [g for g, n in enumerate(use) for _ in range(n)]
            while times:
                chosen, wanted = [], {}
                for g in slots:
                    at = next(i for i, (n, c) in enumerate(waiting[g]) if c > wanted.get((g, i), 0))
                    wanted[g, at] = wanted.get((g, at), 0) + 1
                    chosen.append(waiting[g][at][0])
                step = min(times, *(waiting[g][at][1] // n for (g, at), n in wanted.items()))
                for (g, at), n in wanted.items():
                    waiting[g][at][1] -= step * n
                waiting = [[w for w in part if w[1]] for part in waiting]
                patterns.append((chosen, step))
                times -= step
    rooms: dict[int, list[tuple[list[int], int]]] = {}
    for chosen, times in patterns:
        rooms.setdefault(capacity - sum(chosen), []).append((chosen, times))
    for n in range(min(short, capacity), 0, -1):
        left = int(histogram[n])
        while left:
            room = next((r for r in range(n, capacity) if rooms.get(r)), None)
            if room is None:
                rooms.setdefault(capacity, []).append(([], -(-left // (capacity // n))))
                room = capacity
            chosen, times = rooms[room].pop()
            each = min(room // n, left)
            used = min(times, left // each)
            if used < times:
                rooms[room].append((chosen, times - used))
            rooms.setdefault(room - each * n, []).append((chosen + [n] * each, used))
            left -= each * used
    return [pattern for found in rooms.values() for pattern in found if pattern[0]]


def _places(patterns: list[tuple[list[int], int]], capacity: int) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length, runs of places: number of the first piece, first sequence, and offset in it."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    filled, sequence = np.zeros(capacity + 1, np.int64), 0
    for chosen, times in patterns:
        offset = 0
        for n in chosen:
            out.setdefault(n, []).append((int(filled[n]), sequence, offset))
            filled[n] += times
            offset += n
        sequence += times
    return {n: tuple(np.array(c, np.int64) for c in zip(*runs, strict=True)) for n, runs in out.items()}


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """`pieces` with sequence_id and offset: sequences of at most `capacity` tokens, filled without gaps from 0.

    Lengths must be between 1 and `capacity`. `pieces` is written once to the shared work folder, so that numbers given
    to rows stay theirs; pass the columns that should come back, not the token ids unless they are wanted.
    """
    spark = pieces.sparkSession
    stored = scratch_path(spark, "pieces")
    pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    saved = spark.read.parquet(stored)
    counts = saved.groupBy("_part", length).agg(F.count(F.lit(1)).alias("_n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy(length).agg(F.sum("_n").alias("n")).collect():
        histogram[row[length]] = row["n"]
    places = spark.sparkContext.broadcast(_places(plan(histogram, capacity), capacity))
    earlier = Window.partitionBy(length).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_part", length, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    own = Window.partitionBy("_part", length).orderBy("_row")
    numbered = saved.withColumn("_own", F.row_number().over(own) - 1).join(first, ["_part", length])

    def place(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        n, number = sizes.to_numpy(), numbers.to_numpy()
        sequence, offset = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
        for size in np.unique(n):
            rows = n == size
            begins, sequences, offsets = places.value[size]
            run = np.searchsorted(begins, number[rows], "right") - 1
            sequence[rows], offset[rows] = sequences[run] + number[rows] - begins[run], offsets[run]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    put = F.arrow_udf(place, "sequence_id long, offset long").asNondeterministic()
    return numbered.withColumn("_place", put(F.col(length), F.col("_first") + F.col("_own"))).select(
        *[c for c in pieces.columns], "_place.sequence_id", "_place.offset")
