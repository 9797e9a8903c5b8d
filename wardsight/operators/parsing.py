"""Parse text lines into typed transactions, baselines and labels.

Line parsers take a DataFrame with a ``line`` column. Other columns, such as ``line_no``, pass
through. A *validated* DataFrame has one row per input line and two extra columns, ``reason`` and
``raw_line``, both null unless the line is rejected.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnotnull,
    lit,
    nullif,
    size,
    struct,
    to_csv,
    translate,
    when,
)

from wardsight.functions import text
from wardsight.functions.dates import month_start, year_month
from wardsight.operators.evaluation import with_columns_evaluated_once

MALFORMED_LINE = "MALFORMED_LINE"
INVALID_FIELDS = "INVALID_FIELDS"
INVALID_BILLING_AMOUNT = "INVALID_BILLING_AMOUNT"
TOO_FEW_FIELDS = "TOO_FEW_FIELDS"
TOO_MANY_FIELDS = "TOO_MANY_FIELDS"


@dataclass(frozen=True)
class LineLayout:
    """Zero-based positions of the date, amount and region fields in an enriched line."""

    date: int = 5
    amount: int = 9
    region: int = 16


ENRICHED_LAYOUT = LineLayout()


def _with_fields(lines: DataFrame, **field_indices: int) -> DataFrame:
    """Add ``n_fields`` and the named fields as trimmed strings."""
    fields = col("fields")
    tokenized = with_columns_evaluated_once(lines, fields=text.split_csv(col("line")))
    columns = {
        name: text.csv_field(fields, index) for name, index in field_indices.items()
    }
    return with_columns_evaluated_once(
        tokenized, n_fields=size(fields), **columns
    ).drop("fields")


def _with_reject_reason(df: DataFrame, reason_sql: str, raw_line: Column) -> DataFrame:
    validated = df.withColumn("reason", expr(reason_sql))
    return validated.withColumn("raw_line", when(isnotnull("reason"), raw_line)).drop(
        "line"
    )


def _validate_values(df: DataFrame, is_malformed: str, raw_line: Column) -> DataFrame:
    """Parse and validate ``region``, ``date_text`` and ``amount_text``; report the first error."""
    parsed = with_columns_evaluated_once(
        df.withColumn("year_month", year_month("date_text")),
        amount=text.parse_amount(col("amount_text")),
    )
    reason_sql = f"""CASE WHEN {is_malformed} THEN '{MALFORMED_LINE}'
                      WHEN region = '' OR length(date_text) < 7 THEN '{INVALID_FIELDS}'
                      WHEN amount IS NULL THEN '{INVALID_BILLING_AMOUNT}' END"""
    return _with_reject_reason(parsed, reason_sql, raw_line).drop(
        "date_text", "amount_text"
    )


def check_transactions(
    lines: DataFrame, layout: LineLayout = ENRICHED_LAYOUT, **also: int
) -> DataFrame:
    """Parse enriched lines into validated ``region, year_month, amount`` rows.

    Headers are rejected like any invalid line. ``also`` maps extra column names to field positions.
    """
    df = _with_fields(
        lines,
        region=layout.region,
        date_text=layout.date,
        amount_text=layout.amount,
        **also,
    )
    is_too_short = f"n_fields <= {max(astuple(layout))}"
    return _validate_values(df, is_too_short, col("line")).drop("n_fields")


def check_records(
    records: DataFrame, *passthrough_columns: str, layout: LineLayout = ENRICHED_LAYOUT
) -> DataFrame:
    """Apply the ``check_transactions`` rules to enriched records already split into columns.

    Date and amount are resolved by position, and region by name. ``passthrough_columns`` are kept.
    """
    columns = [text.quoted(name) for name in records.columns]
    if len(columns) <= max(layout.date, layout.amount):
        raise ValueError(
            f"records of {len(columns)} columns are too short for {layout}"
        )

    def trim_column(name: str) -> Column:
        return text.trim_field(col(name).cast("string"))

    df = records.select(
        *passthrough_columns,
        struct(*columns).alias("line"),
        trim_column("region").alias("region"),
        trim_column(columns[layout.date]).alias("date_text"),
        trim_column(columns[layout.amount]).alias("amount_text"),
    )
    return _validate_values(df, "false", to_csv("line", text.STANDARD_CSV_OUTPUT))


def check_ragged_lines(
    lines: DataFrame, columns: Sequence[str], pad: bool = True
) -> DataFrame:
    """Parse ragged CSV lines into validated records with the given columns and ``n_fields``.

    Empty fields become null and values are not trimmed. Lines with too many fields are rejected, as
    are lines with too few unless ``pad`` is true. ``is_skipped`` flags empty lines and headers.
    """
    fields = col("fields")
    values = {
        name: nullif(text.unquote(get(fields, index)), lit(""))
        for index, name in enumerate(columns)
    }

    def lowercase_ascii(value: Column) -> Column:
        return translate(value, string.ascii_uppercase, string.ascii_lowercase)

    is_header = lowercase_ascii(values[columns[0]]).eqNullSafe(
        lowercase_ascii(lit(columns[0]))
    )
    df = with_columns_evaluated_once(lines, fields=text.split_csv(col("line"))).select(
        *lines.columns,
        size(fields).alias("n_fields"),
        ((col("line") == "") | is_header).alias("is_skipped"),
        *(value.alias(name) for name, value in values.items()),
    )
    reason_sql = f"""CASE WHEN is_skipped THEN NULL
                      WHEN n_fields > {len(columns)} THEN '{TOO_MANY_FIELDS}'
                      WHEN n_fields < {len(columns)} AND NOT {pad} THEN '{TOO_FEW_FIELDS}' END"""
    return _with_reject_reason(df, reason_sql, col("line"))


def check_labels(lines: DataFrame) -> DataFrame:
    """Parse label lines into validated ``region, is_anomaly`` rows, rejecting only short lines."""
    df = _with_fields(lines, region=0, flag=4)
    df = df.withColumn("is_anomaly", text.parse_flag(col("flag")))
    reason_sql = f"if(n_fields < 5, '{MALFORMED_LINE}', NULL)"
    return _with_reject_reason(df, reason_sql, col("line")).drop("n_fields", "flag")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "raw_line")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their reject reason and source metadata."""
    metadata_columns = [
        name for name in ("line_no", "received_at") if name in validated.columns
    ]
    return validated.filter("reason IS NOT NULL").select(
        *metadata_columns, "raw_line", "reason"
    )


def parse_transactions(
    lines: DataFrame, layout: LineLayout = ENRICHED_LAYOUT
) -> DataFrame:
    """Parse enriched lines into ``region, year_month, amount``, dropping invalid lines."""
    return filter_accepted(check_transactions(lines, layout))


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse label lines with at least five fields. Unparseable months and numbers become null."""
    df = _with_fields(lines, region=0, year_month=1, amount_text=2, z_text=3, flag=4)
    typed_columns = {
        "month_start": month_start("year_month"),
        "amount": text.parse_amount(col("amount_text")),
        "z_score": text.parse_amount(col("z_text")),
        "is_anomaly": text.parse_flag(col("flag")),
    }
    labels = df.filter("n_fields >= 5").withColumns(typed_columns)
    return labels.drop("line", "n_fields", "amount_text", "z_text", "flag")


def parse_baseline(lines: DataFrame) -> DataFrame:
    """One ``region, year_month, mean, stddev`` per key, from its line with the last ``line_no``.

    Short lines are skipped. A statistic that is not a number fails the job, even in a line that a
    later one replaces, because a damaged file would otherwise label everything wrongly.
    """
    df = _with_fields(lines, region=0, year_month=1, mean=2, stddev=3)
    is_valid = """CASE WHEN n_fields < 4 THEN false
                     WHEN mean IS NOT NULL AND stddev IS NOT NULL THEN true
                     ELSE raise_error('a baseline statistic is not a number: ' || line) END"""
    return (
        df.withColumns(
            {name: text.parse_statistic(col(name)) for name in ("mean", "stddev")}
        )
        .filter(is_valid)
        .groupBy("region", "year_month")
        .agg(expr("max_by(struct(mean, stddev), line_no) AS latest"))
        .select("region", "year_month", "latest.*")
    )
