"""Building blocks of the DuckDB reference SQL kept beside each operator.

Every report has an independent statement of what it returns, written in plain
SQL over the raw tables (registered as views under their table names). Tests
run that SQL in DuckDB and compare it with the Spark result. The fragments here
spell out the cleaning rules and the exact half-away-from-zero rounding once.
"""

from __future__ import annotations

WS = r"[ \t\r\n]"


def trim_ws(col: str) -> str:
    """Leading and trailing white space removed."""
    return rf"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def title_words(col: str) -> str:
    """Trim, then capitalise every run of letters and digits."""
    runs = rf"regexp_extract_all({trim_ws(col)}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    body = r"CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END"
    return f"CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform({runs}, lambda r: {body}), '') END"


def phone(col: str) -> str:
    return (
        f"CASE WHEN {col} LIKE '%-%' THEN regexp_replace({col}, '[^0-9]', '', 'g') "
        f"WHEN {col} LIKE '+254%' THEN '0' || substr({col}, 5) "
        f"WHEN {trim_ws(col)} = '' THEN NULL ELSE {col} END"
    )


def mixed_date(d: str) -> str:
    def part(sep: str, i: int) -> str:
        return f"split_part({d}, '{sep}', {i})"

    def iso(y: str, m: str, dd: str) -> str:
        return f"TRY_CAST({y} || '-' || {m} || '-' || {dd} AS DATE)"

    century = f"CASE WHEN TRY_CAST({part('-', 3)} AS INTEGER) < 70 THEN '20' ELSE '19' END || {part('-', 3)}"
    return (
        f"CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN {iso(part('/', 3), part('/', 2), part('/', 1))} "
        f"WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({d} AS DATE) "
        f"WHEN regexp_full_match({d}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN {iso(century, part('-', 2), part('-', 1))} "
        f"WHEN regexp_full_match({d}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND TRY_CAST({part('-', 2)} AS INTEGER) > 12 "
        f"THEN {iso(part('-', 3), part('-', 1), part('-', 2))} "
        f"WHEN regexp_full_match({d}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN {iso(part('-', 3), part('-', 2), part('-', 1))} END"
    )


def digits(col: str) -> str:
    return f"regexp_replace({col}, '[^0-9]', '', 'g')"


def amount(col: str) -> str:
    return f"CASE WHEN {digits(col)} <> '' THEN TRY_CAST({digits(col)} AS DECIMAL(12,2)) END"


def decimal_text(col: str, precision: int, scale: int) -> str:
    t = trim_ws(col)
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END"
    )


def int_text(col: str) -> str:
    t = trim_ws(col)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def round_div(num_units: str, den: str, places: int, out: str, num_scale: int = 0) -> str:
    """(num_units / 10^num_scale) / den rounded half away from zero, in integers."""
    a = f"CAST({num_units} AS HUGEINT)"
    b = f"(CAST(NULLIF({den}, 0) AS HUGEINT) * {10**num_scale})"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {10**places} + abs({b})) // (2 * abs({b}))))"
    unit = f"CAST(1 AS DECIMAL(38,{places}))" if places == 0 else f"CAST('0.{'0' * (places - 1)}1' AS DECIMAL({places + 1},{places}))"
    return f"CAST(CAST({q} AS DECIMAL({37 - places},0)) * {unit} AS {out})"


def cents(col: str) -> str:
    """A money value as an integral count of cents."""
    return f"CAST({col} * 100 AS HUGEINT)"


def mean_2dp(col: str, out: str = "DECIMAL(16,2)") -> str:
    return round_div(f"sum({col})", f"count({col})", 2, out)


def float_mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


def is_clock(col: str) -> str:
    """Whether the text is a time written H:MM, HH:MM or HH:MM:SS."""
    return (
        f"(regexp_full_match({col}, '([0-1]?[0-9]|2[0-3]):[0-5][0-9]') "
        f"OR regexp_full_match({col}, '([0-1][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))"
    )


def clock_seconds(col: str) -> str:
    parts = [f"coalesce(TRY_CAST(split_part({col}, ':', {i}) AS BIGINT), 0) * {n}" for i, n in ((1, 3600), (2, 60), (3, 1))]
    return f"({' + '.join(parts)})"


def with_bookings(body: str) -> str:
    from faretrail.operators.cleaning import BOOKINGS_SQL

    return f"WITH bookings AS ({BOOKINGS_SQL}) {body}"


def with_trips(body: str) -> str:
    from faretrail.operators.cleaning import BOOKINGS_SQL
    from faretrail.operators.trips import TRIPS_SQL

    return f"WITH bookings AS ({BOOKINGS_SQL}), trips AS ({TRIPS_SQL}) {body}"
