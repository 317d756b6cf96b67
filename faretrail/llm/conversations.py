"""Finds faults in conversations and repairs them with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in pairs. The ways to
edit a conversation into one form a lattice: a node is a number of turns read and the role written last;
an arc keeps, re-labels, deletes or inserts a turn at a whole-number cost. The cheapest way through is
found by auction. Every node has a price, a lower bound of the cost from there to the end. A path grows
from its origin along the arc that is cheapest with the price behind it, and where that costs more than
the node's own price, the price rises and the path steps back. Once the prices have settled, the arcs
that cost just the difference of their ends' prices are those of the cheapest ways, and the one whose
edits come first in the alphabet is traced along them.

A turn counts for the lattice by its role and its fault alone, one letter for both. So a long conversation
comes together as such letters, no more than the edits it is given back; its texts are read a batch at a time.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.session import scratch_path

ROLES = "sua"  # initials of system, user and assistant
FAULTS = ("truncated", "blank", "duplicate")
KEEP, RELABEL, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
STRETCH = 64
_BLANK = r"^[\x20\x09-\x0D]*$"
_ENDED = r"[.!?][\x20\x09-\x0D]*$"
# What is written last: nothing, then system, user, assistant. After each, the role that an inserted or re-labelled turn takes.
_NEXT = (2, 2, 3, 2)
_NAMES = ("", "system", "user", "assistant")
_AT_END = (0, 3)


def _role_and_fault(letter: str) -> tuple[int, int]:
    """A turn's role (its initial's place in ROLES from 1, or 0) and its fault's place in FAULTS from 1, or 0."""
    return divmod(ord(letter) - ord("A"), len(FAULTS) + 1)


@lru_cache(maxsize=64)
def _arcs(letter: str | None, last: int) -> tuple[tuple[str, int, int, int], ...]:
    """(edit, cost, turns read, role written last) of every arc, in the order of the edits' names. `letter` is None behind the last turn."""
    following = _NEXT[last]
    found = [("I", INSERT, 0, following)]
    if letter is None:
        return (*((("", 0, 1, 0),) if last in _AT_END else ()), *found)
    role, fault = _role_and_fault(letter)
    found.insert(0, ("D", DELETE, 1, last))
    if fault < 2:  # blank and duplicate turns must go
        if role == following or (role == 1 and last == 0):
            found.append(("K", KEEP + TRUNCATED * fault, 1, role))
        found.append(("R", RELABEL + TRUNCATED * fault, 1, following))
    return tuple(found)


class _Lattice:
    """Prices over the turns `letters[begin:end]`, with those of the nodes behind them settled before."""

    def __init__(self, letters: str, begin: int, end: int, settled: list[int]):
        self.turns = [letters[i] if i < len(letters) else None for i in range(begin, end)]
        self.prices = [[0] * 4 for _ in self.turns] + [settled]
        self.exact = {(len(self.turns), last) for last in range(4)}
        self.leads: dict[tuple[int, int], bool] = {}

    def settle(self, last: int) -> int:
        """Auction from the first node after `last` until its path reaches settled nodes; the cost to the end."""
        path, prices = [(0, last)], self.prices
        while path[-1] not in self.exact:
            at, role = path[-1]
            cost, onward = min((price + prices[at + read][to], (at + read, to)) for _, price, read, to in _arcs(self.turns[at], role))
            if prices[at][role] < cost:
                prices[at][role] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
        self.exact.update(path)
        return prices[0][last]

    def _tight(self, at: int, last: int):
        for edit, price, read, to in _arcs(self.turns[at], last):
            if self.prices[at][last] == price + self.prices[at + read][to]:
                yield edit, at + read, to

    def _leads_on(self, at: int, last: int) -> bool:
        """Whether tight arcs lead from here to the settled nodes behind. Prices that no path needed may be too low for that."""
        if at == len(self.turns):
            return True
        if (at, last) not in self.leads:
            self.leads[at, last] = any(self._leads_on(a, to) for _, a, to in self._tight(at, last))
        return self.leads[at, last]

    def trace(self, last: int) -> tuple[str, int]:
        """The first cheapest edits from `last` on, and the role written last."""
        at, edits = 0, []
        while at < len(self.turns):
            edit, at, last = next(arc for arc in self._tight(at, last) if self._leads_on(*arc[1:]))
            edits.append(edit)
        return "".join(edits), last


@lru_cache(maxsize=10_000)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and edits that make a conversation of these turns sound: K keeps, R re-labels, D deletes, I inserts.

    Stretches are settled from the last to the first, so the work grows with the conversation's length.
    """
    if not letters:
        return 0, ""
    stretches, settled = [], [0] * 4
    for begin in reversed(range(0, len(letters) + 1, STRETCH)):
        lattice = _Lattice(letters, begin, min(begin + STRETCH, len(letters) + 1), settled)
        settled = [lattice.settle(last) for last in (range(4) if begin else range(1))]
        stretches.append(lattice)
    last, edits = 0, []
    for lattice in reversed(stretches):
        own, last = lattice.trace(last)
        edits.append(own)
    return settled[0], "".join(edits)


def _examine(letters: str) -> tuple:
    """How often each fault occurs and roles that may not follow each other do, and the cheapest edits with their cost."""
    turns = [_role_and_fault(c) for c in letters]
    faults = [sum(f == kind for _, f in turns) for kind in range(1, len(FAULTS) + 1)]
    illegal = sum((a, b) not in ((1, 2), (2, 3), (3, 2)) for (a, _), (b, _) in zip(turns, turns[1:]))
    return (*faults, illegal, *cheapest_edits(letters))


def in_order(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns as (conv_id, turn, role, text, at) in the shared work folder; `at` grows with their order.

    The order is by turn, nulls first, then role and text. Null roles and texts become empty.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    # The start of the text spreads a conversation whose turns all have one number.
    spread = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    saved = scratch_path(turns.sparkSession, "turns")
    spread.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()).write.parquet(saved)
    return turns.sparkSession.read.schema(rows.withColumn("at", F.lit(0).cast("long")).schema).parquet(saved)


def examine(ordered: DataFrame) -> DataFrame:
    """One row per conversation of `in_order`'s turns: conv_id, gaps, truncated, blank, duplicate, illegal, cost, audit.

    `gaps` counts turn numbers missing between the least and the greatest. A turn's first fault counts: `blank` without any character but
    ASCII white space, `duplicate` with the role and text of an earlier one, `truncated` not ending in a full stop, exclamation or
    question mark. `illegal` counts neighbours whose roles may not follow each other. `audit` is the cheapest edits.
    """
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = ordered.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), same.alias("same"),
                          F.col("text").rlike(_BLANK).alias("blank"), F.col("text").rlike(_ENDED).alias("ended"))
    first = rows.groupBy("conv_id", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 2).when(F.col("first").isNull(), 3).when(~F.col("ended"), 1).otherwise(0)
    role = F.when(F.col("initial") == "", 0).otherwise(F.instr(F.lit(ROLES), F.col("initial")))
    letters = rows.join(first, "at", "left").select("conv_id", "turn", "at", F.char(ord("A") + (len(FAULTS) + 1) * role + fault).alias("letter"))

    def joined(place: str, piece: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, piece))), lambda x: x[piece]), "")

    pieces = letters.groupBy("conv_id", "turn", F.shiftright("at", 12).alias("piece")).agg(F.min("at").alias("at"), joined("at", "letter").alias("letters"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    whole = pieces.groupBy("conv_id").agg(gaps.alias("gaps"), joined("at", "letters").alias("letters"))

    def judge(letters: pa.Array) -> pa.Array:
        rows = [_examine(x) for x in letters.to_pylist()]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.string())],
                                          [*FAULTS, "illegal", "cost", "audit"])

    kinds = ", ".join(f"{c} long" for c in (*FAULTS, "illegal", "cost"))
    judged = whole.withColumn("found", F.arrow_udf(judge, f"{kinds}, audit string").asNondeterministic()(F.col("letters")))
    return judged.select("conv_id", "gaps", "found.*")


def _edited(batches):
    """(conversation, role, text) of every turn after the edits, from rows in order of which each conversation's first holds its edits."""
    conversation, edits, at, last = None, "", 0, 0

    def written():
        """The turns inserted before the next one is read."""
        nonlocal at, last
        while at < len(edits) and edits[at] == "I":
            at, last = at + 1, _NEXT[last]
            yield conversation, _NAMES[last], ""

    for batch in batches:
        for conv, role, text, place in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if place < 0:
                conversation, edits, at, last = conv, text, 0, 0
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    last = ROLES.index(role[0]) + 1 if edit == "K" else _NEXT[last]
                    yield conversation, role if edit == "K" else _NAMES[last], text
            yield from written()


def _with_edits(ordered: DataFrame, examined: DataFrame) -> DataFrame:
    heads = examined.select("conv_id", F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(-1).cast("long").alias("at"))
    rows = ordered.select("conv_id", "role", "text", "at").unionByName(heads)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at")


def repaired_turns(ordered: DataFrame, examined: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) after the edits that `examine` found, numbered from 0 in each conversation."""
    kind = ordered.schema["conv_id"].dataType.simpleString()

    def write(batches):
        before, n, rows = object(), 0, []
        for conv, role, text in _edited(batches):
            before, n = conv, n + 1 if conv == before else 0
            rows.append((conv, n, role, text))
            if len(rows) == 1000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    def _batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["conv_id", "turn", "role", "text"])

    return _with_edits(ordered, examined).mapInArrow(write, f"conv_id {kind}, turn long, role string, text string")


def repaired_digests(ordered: DataFrame, examined: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of every conversation that has turns left: the digest of its lines `role:text`."""
    kind = ordered.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        for conv, turns in groupby(_edited(batches), key=itemgetter(0)):
            total, joint = hashlib.sha256(), b""
            for _, role, text in turns:
                total.update(joint + f"{role}:{text}".encode("utf-8", "replace"))
                joint = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([total.hexdigest()])], ["conv_id", "repaired_sha256"])

    return _with_edits(ordered, examined).mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
