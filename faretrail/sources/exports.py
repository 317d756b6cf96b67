"""Parsing depot CSV exports that arrive as lines of text.

Each export file is a header line followed by comma-separated data lines with
the 21 staging fields. Parsing is done with native regular expressions, line by
line, so it runs inside the JVM on any number of files in parallel:

* a leading byte-order mark and one trailing carriage return are removed;
* a line parses when it is a sequence of fields, each either quoted
  ("..." with "" for a quote inside) or unquoted (no comma, and quotes only in
  pairs, which stay in the text), and has exactly 21 of them;
* an unquoted empty field is NULL, a quoted empty field the empty string, and
  all other text is kept exactly.

Lines that do not parse go to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.schema import STAGING_COLUMNS

_QUOTED = '"(?:[^"]++|"")*+"(?![^,])'
_UNQUOTED = '[^,"]*+(?:"[^,"]*+"[^,"]*+)*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
_WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+\\z"

REASON = "reason"


def _line_text(line):
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\r\\z", "")


def split_export_lines(lines: DataFrame) -> DataFrame:
    """Add `_fields` (the unquoted field texts), `reason` (NULL when the line parses) and `_header`."""
    text = _line_text(F.col("line"))
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    well_formed = text.rlike(_WELL_FORMED)
    reason = (
        F.when(text == "", "empty line")
        .when(~well_formed & (quotes % 2 == 1), "unterminated quote")
        .when(~well_formed, "stray quote")
        .when(F.size(fields) != len(STAGING_COLUMNS), F.concat(F.lit("expected 21 fields, found "), F.size(fields)))
    )
    unquoted = F.transform(
        fields,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(f.rlike(f"^{_QUOTED}\\z"), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f),
    )
    return lines.withColumns({"_header": F.col("line_no") == 1, "_fields": unquoted, REASON: reason})


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into parsed booking rows and quarantined lines.

    Returns (rows, quarantine): rows have file_name, line_no and the 21 staging
    text columns; quarantine has file_name, line_no, line and reason. Header
    lines (line 1 of each file) give neither.
    """
    return parse_export_lines_from_split(split_export_lines(lines))


def parse_export_lines_from_split(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """parse_export_lines over the output of split_export_lines."""
    split = split.where(~F.col("_header"))
    rows = split.where(F.col(REASON).isNull()).select(
        "file_name", "line_no", *[F.col("_fields")[i].alias(c) for i, c in enumerate(STAGING_COLUMNS)]
    )
    quarantine = split.where(F.col(REASON).isNotNull()).select("file_name", "line_no", "line", REASON)
    return rows, quarantine


def export_load_report(lines: DataFrame) -> DataFrame:
    """Per export file: lines, parsed booking rows and quarantined lines, in one aggregation."""
    split = split_export_lines(lines)
    data = ~F.col("_header")
    return split.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(data & F.col(REASON).isNull()).alias("n_rows"),
        F.count_if(data & F.col(REASON).isNotNull()).alias("n_quarantined"),
    )
