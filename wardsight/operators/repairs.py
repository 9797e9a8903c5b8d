"""Repair rejected lines that have a missing region or commas in the amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    nullif,
    replace,
    sequence,
    size,
    transform,
    translate,
    when,
)

from wardsight.functions import text
from wardsight.functions.names import clean_name
from wardsight.operators.evaluation import with_columns_evaluated_once
from wardsight.operators.joins import join_lookup
from wardsight.operators.parsing import (
    ENRICHED_LAYOUT,
    filter_accepted,
    check_transactions,
)

_HOSPITAL_FIELD = 7
_THOUSANDS_PATTERN = r"\A[+-]?[0-9]{1,3}(?:,[0-9]{3})++\.[^,]*+\z"
_DECIMAL_COMMA_PATTERN = r"\A[^,]*+,[0-9]{2}\z"


def get_most_frequent_regions(lines: DataFrame) -> DataFrame:
    """Return the most frequent region per ``hospital_cleaned`` as ``usual_region``.

    Only valid lines are counted. Ties go to the region that sorts first.
    """
    valid_lines = filter_accepted(check_transactions(lines, hospital=_HOSPITAL_FIELD))
    raw_name_counts = valid_lines.groupBy("hospital", "region").agg(
        expr("count(*) AS n")
    )
    cleaned = with_columns_evaluated_once(
        raw_name_counts, hospital_cleaned=clean_name(col("hospital"))
    )
    return (
        cleaned.filter("hospital_cleaned <> ''")
        .groupBy("hospital_cleaned", "region")
        .agg(expr("sum(n) AS n"))
        .groupBy("hospital_cleaned")
        .agg(expr("min(struct(-n, region)).region AS usual_region"))
    )


def repair_lines(rejects: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Add ``is_repaired`` to rejects and, if true, ``repaired_line, region, year_month, amount``.

    An empty or missing region is imputed with the hospital's most frequent one. Thousands
    separators are removed, and a decimal comma becomes a point. A line that ends at or before the
    amount is not repaired, since the amount may be truncated. Repaired lines must pass the same
    validation as any other line.
    """
    layout, fields = ENRICHED_LAYOUT, col("fields")
    parsed = with_columns_evaluated_once(
        rejects, fields=text.split_csv(col("raw_line"))
    )
    hospital = text.csv_field(fields, _HOSPITAL_FIELD)
    cleaned = with_columns_evaluated_once(parsed, hospital_cleaned=clean_name(hospital))
    region = nullif(text.csv_field(fields, layout.region), lit(""))
    amount = text.csv_field(fields, layout.amount)
    normalized_amount = (
        when(amount.rlike(_THOUSANDS_PATTERN), replace(amount, lit(",")))
        .when(amount.rlike(_DECIMAL_COMMA_PATTERN), translate(amount, ",", "."))
        .otherwise(amount)
    )

    def repair_field(index: Column) -> Column:
        return (
            when(index == layout.region, coalesce(region, "usual_region"))
            .when(index == layout.amount, normalized_amount)
            .otherwise(text.unquote(get(fields, index)))
        )

    indices = sequence(lit(0), greatest(size(fields) - 1, lit(layout.region)))
    rebuilt_line = array_join(
        transform(transform(indices, repair_field), text.quote_if_needed), ",", ""
    )
    candidates = with_columns_evaluated_once(
        join_lookup(cleaned, region_lookup, ["hospital_cleaned"], "left"),
        repaired_line=when(size(fields) > layout.amount + 1, rebuilt_line).otherwise(
            ""
        ),
    )
    validated = check_transactions(
        candidates.selectExpr(
            "struct(*) AS reject", "repaired_line", "repaired_line AS line"
        )
    )
    repaired_columns = ("repaired_line", "region", "year_month", "amount")
    return validated.selectExpr(
        *(f"reject.{name}" for name in rejects.columns),
        "reason IS NULL AS is_repaired",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in repaired_columns),
    )
