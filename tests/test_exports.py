"""Export parsing against Python's csv module, line by line."""

from __future__ import annotations

import csv

from faretrail.sources import exports


def _brute_force(lines):
    parsed, quarantined = {}, set()
    for file_name, line_no, line in lines:
        if line_no == 1:
            continue
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        try:
            rec = next(csv.reader([text], quoting=csv.QUOTE_NOTNULL, strict=True), None)
        except csv.Error:
            rec = None
        if rec is None or len(rec) != 21:
            quarantined.add((file_name, line_no))
        else:
            parsed[(file_name, line_no)] = tuple(rec)
    return parsed, quarantined


def test_parsed_rows_match_csv_module(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/booking_exports.parquet")
    expected, expected_q = _brute_force(lines.collect())
    rows, quarantine = exports.parse_export_lines(lines)
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows.collect()}
    got_q = {(r.file_name, r.line_no) for r in quarantine.collect()}
    assert got == expected
    assert got_q == expected_q


def test_odd_lines(spark):
    # Made-up lines covering quoting, a byte-order mark, a carriage return and broken lines.
    fields = ["BK1", '"Ann ""Jo"", Lee"', "", '""', *["x"] * 17]
    good = ",".join(fields)
    lines = spark.createDataFrame(
        [
            ("f", 1, "﻿header"),
            ("f", 2, good + "\r"),
            ("f", 3, good + ",extra"),
            ("f", 4, '"unterminated,' + good),
            ("f", 5, ""),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows, quarantine = exports.parse_export_lines(lines)
    got = rows.collect()
    assert len(got) == 1
    r = got[0]
    assert (r.booking_id, r.passenger_name, r.passenger_phone, r.passenger_gender) == ("BK1", 'Ann "Jo", Lee', None, "")
    assert {q.line_no for q in quarantine.collect()} == {3, 4, 5}
    report = exports.export_load_report(lines).collect()[0]
    assert (report.n_lines, report.n_rows, report.n_quarantined) == (5, 1, 3)


def test_load_report_matches_brute_force(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/booking_exports.parquet")
    collected = lines.collect()
    parsed, quarantined = _brute_force(collected)
    expected = {}
    for file_name, _, _ in collected:
        expected.setdefault(file_name, [0, 0, 0])[0] += 1
    for file_name, _ in parsed:
        expected[file_name][1] += 1
    for file_name, _ in quarantined:
        expected[file_name][2] += 1
    got = {r.file_name: [r.n_lines, r.n_rows, r.n_quarantined] for r in exports.export_load_report(lines).collect()}
    assert got == expected
