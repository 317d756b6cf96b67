"""Personal data in texts: proposals by pattern, proof by checksum, confidence by context.

Regular expressions propose spans. Validators confirm them: parts of an IP address
stay within 255, card numbers pass Luhn, bank accounts pass mod-97. Words such as
"phone" or "card" shortly before a span raise its score; a local phone number, which
has no checksum, is kept only with such a word.

Everything is a native column expression over one row's text: no shuffle, and spans
are 0-based code points, end exclusive. Possessive quantifiers keep every pattern
linear in the text, also on texts that are one long run of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # A local part starts where its run of characters does, or right after the match before.
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}|\x20[0-9]{1,3})?\b",
    "local_phone": r"(?<![0-9+])(?<![0-9][\x20(.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
# Character that a text must hold for the pattern to match at all.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|address|server|host",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank",
    "local_phone": "phone|call|tel|mobile|fax",
}
SCORES = {"email": 0.8, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
LEAST_SCORE = 0.6


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod_97(account: Column) -> Column:
    """Whether the account, its first four characters moved to the end and letters read as 10 to 35, leaves 1 modulo 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod_97(found)
    return F.lit(True)


def _place(gaps: Column, matches: Column, kind: str) -> Column:
    """Spans of the matches of one kind, given the text between them."""
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>")

    def take(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{CONTEXT[kind]})")
        score = F.lit(SCORES[kind]) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), score.alias("score"))
        keep = _valid(kind, piece["match"]) & (score >= LEAST_SCORE)
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    pieces = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), take, lambda done: done["spans"])


def find_private_data(docs: DataFrame, text: str = "text", into: str = "private_data") -> DataFrame:
    """`docs` with an array column `into` of (start, kind, end, score), by start, then kind; `kind` indexes `KINDS`.

    Null and empty texts give an empty array. Rows and other columns stay; names starting with `_pd_` are used within.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # One step per projection, so that no pattern runs once for each use of its result.
    matches = {}
    for kind in KINDS:
        found = F.regexp_extract_all(body, F.lit(PATTERNS[kind]), F.lit(0))
        matches[f"_pd_{kind}"] = F.when(F.contains(body, F.lit(_NEEDS[kind])), found).otherwise(F.array().cast("array<string>")) if kind in _NEEDS else found
    out = docs.withColumns(matches)
    gaps = {f"_pd_gap_{k}": F.when(F.size(f"_pd_{k}") > 0, F.split(body, PATTERNS[k], -1)) for k in KINDS}
    out = out.withColumns(gaps)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>")
    spans = [F.when(F.size(f"_pd_{k}") > 0, _place(F.col(f"_pd_gap_{k}"), F.col(f"_pd_{k}"), k)).otherwise(none) for k in KINDS]
    return out.withColumn(into, F.array_sort(F.concat(*spans))).drop(*matches, *gaps)


def span_list(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with each span of private data replaced by its kind in brackets, as in `[email]`.

    Where spans overlap, the first gives the name and all their characters go. Null texts stay null.
    """
    found = find_private_data(docs, text, "_pd_spans")
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def take(done: Column, span: Column) -> Column:
        between = F.substring(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["start"] >= done["at"], F.get(names, span["kind"])).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], F.array(between, label)).alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(F.col("_pd_spans"), begin, take,
                        lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(F.col(text), done["at"] + 1)))
    return found.withColumn(text, F.when(F.size("_pd_spans") > 0, clean).otherwise(F.col(text))).drop("_pd_spans")
