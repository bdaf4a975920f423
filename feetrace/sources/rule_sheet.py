"""Read the analysts' rule sheet from its CSV export."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import (
    COUNTRY,
    MAX_EXPECTED_TRANSACTIONS,
    MIN_EXPECTED_TRANSACTIONS,
    RULE_KEY,
)
from feetrace.operators.rules import PATTERN, prepare_rules
from feetrace.sources.tables import FAIL_ON_BAD_FILES, SourceError, require_columns

# Report column names that payload columns must not collide with.
RESERVED_NAMES = frozenset(
    {
        "platform",
        "frequency",
        "active_users",
        "rule_order",
        "muted",
        "attempts",
        "users",
        "users_without_transactions",
        "users_with_transactions",
        "buckets",
        "bucket_users",
    }
)

# A CSV cell: either quoted, with embedded quotes doubled, or unquoted up to a comma or line break.
_CELL_PATTERN = r"""(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)"""
_RECORD_PATTERN = rf"\G{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+[\r\n]++"


def read_rules(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the sheet as a `rule_sheet` table, with `rule_order` starting at 1.

    Cells are preserved as strings, except that blank keys become '*' and other blank cells become
    '?'. Columns other than the keys and the two thresholds are passed through to the reports.

    Row order breaks ties between rules, so the sheet must be a single file. A record whose cell
    count differs from the header's, or an unclosed quote, raises `SourceError`.
    """
    sheet_df = _read_records(spark, os.fspath(path))
    require_columns(
        sheet_df.columns,
        [COUNTRY, *RULE_KEY, MIN_EXPECTED_TRANSACTIONS, MAX_EXPECTED_TRANSACTIONS],
        f"the rule sheet {path}",
    )
    conflicting_columns = [
        name for name in sheet_df.columns[1:] if name.lower() in RESERVED_NAMES
    ]
    if conflicting_columns:
        raise SourceError(
            f"the rule sheet {path} may not have columns named {', '.join(conflicting_columns)}"
        )

    rules_df = prepare_rules(sheet_df)
    key_columns = (
        F.col(pattern_column).alias(key) for key, pattern_column in PATTERN.items()
    )
    return rules_df.select("rule_order", COUNTRY, *key_columns, "payload.*")


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV file into a `rule_order` column followed by the columns in its header.

    Spark's CSV reader is avoided because it alters CRLF within cells and silently drops extra
    cells.
    """
    raw_df = spark.read.options(**FAIL_ON_BAD_FILES).text(path, wholetext=True)
    if len(raw_df.inputFiles()) != 1:
        raise SourceError(f"the rule sheet {path} must be a single file")
    text = F.concat(F.regexp_replace("value", r"\A[\uFEFF\r\n]+", ""), F.lit("\n"))
    lines_df = raw_df.select(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("all"),
    )
    is_fully_parsed = F.length(F.concat_ws("", "all")) == F.length("text")
    comma_terminated_line = F.regexp_replace("line", r"[\r\n]++\z", ",")
    cells = F.regexp_extract_all(
        comma_terminated_line, F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    records_df = (
        lines_df.select(is_fully_parsed.alias("is_whole"), "all")
        .select("is_whole", F.posexplode("all").alias("number", "line"))
        .select("is_whole", "number", F.transform(cells, _unquote).alias("cells"))
    )
    header = records_df.filter(F.col("number") == 0).first()
    if not header or not header.is_whole:
        raise SourceError(f"the rule sheet {path} has a misplaced quote")
    if malformed_row := records_df.filter(F.size("cells") != len(header.cells)).first():
        raise SourceError(
            f"record {malformed_row.number} of {path} has {len(malformed_row.cells)} cells"
        )
    named_columns = (
        F.col("cells")[i].alias(name or f"column_{i + 1}")
        for i, name in enumerate(header.cells)
    )
    return records_df.filter("number > 0").select(
        F.col("number").cast("long").alias("rule_order"), *named_columns
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
