"""Validation and deduplication of typed bills, and validation of their corrections.

Operators on bills group by ``month``, the first day of the admission month. A date is cheaper to
derive and to hash than a string, so ``year_month`` is formatted only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, trunc, xxhash64, year

from wardsight.functions.dates import year_month
from wardsight.functions.text import is_finite
from wardsight.operators.detection import DEFAULT_THRESHOLD, compute_baseline, label
from wardsight.operators.joins import broadcast_if_small
from wardsight.operators.ranking import with_previous

REGION_MONTH = ("region", "month")
REGION_YEAR = ("region", "admission_year")
BILL_VALUES = ("hospital", "region", "admission_date", "amount")

# Rules a bill must pass to be scored, keyed by rejection reason and evaluated in order.
_BILL_VALIDATION_RULES = {
    "MISSING_REGION": "region IS NOT NULL AND region <> ''",
    "MISSING_ADMISSION_DATE": "admission_date IS NOT NULL",
    "INVALID_BILLING_AMOUNT": "amount IS NOT NULL AND abs(amount) < double('Infinity')",
}
_CORRECTION_VALIDATION_RULES = {
    "MISSING_BILL_ID": "bill_id IS NOT NULL",
    "UNKNOWN_CHANGE_TYPE": "change_type IS NOT NULL AND change_type IN ('upsert', 'delete')",
}


def _filter_valid(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    return df.filter(" AND ".join(rules.values()))


def _filter_invalid(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN NOT ({rule}) THEN '{reason}'" for reason, rule in rules.items()
    )
    return df.withColumn("reason", expr(f"CASE {when_clauses} END")).filter(
        "reason IS NOT NULL"
    )


def filter_usable_bills(billings: DataFrame) -> DataFrame:
    """Keep rows with a region, an admission date and a finite amount, and add their month and year."""
    return _filter_valid(billings, _BILL_VALIDATION_RULES).withColumns(
        {
            "month": trunc("admission_date", "month"),
            "admission_year": year("admission_date"),
        }
    )


def filter_unusable_bills(billings: DataFrame) -> DataFrame:
    """Return the bills that fail validation, with the rejection ``reason``."""
    return _filter_invalid(billings, _BILL_VALIDATION_RULES)


def year_month_column() -> Column:
    """Format ``month`` as the output column ``year_month``."""
    return year_month("month").alias("year_month")


def score_bills(bills: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Label usable bills against the baseline of their own region and month."""
    return label(
        bills, compute_baseline(bills, REGION_MONTH), REGION_MONTH, threshold=threshold
    )


def get_latest_per_bill(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return the latest row for each non-null ``bill_id``, as ordered by ``order_cols``."""
    value_cols = [name for name in df.columns if name != "bill_id"]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    keyed = df.filter("bill_id IS NOT NULL")
    return keyed.groupBy("bill_id").agg(latest).select("bill_id", "latest.*")


def get_latest_deliveries(billings: DataFrame, *columns: str) -> DataFrame:
    """Return ``bill_id``, ``row_id`` and ``columns`` of each bill's latest delivery, usable or not."""
    deliveries = billings.select("bill_id", "received_at", "row_id", *columns)
    return get_latest_per_bill(deliveries, "received_at", "row_id").drop("received_at")


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Keep corrections that have a ``bill_id`` and a change type of ``upsert`` or ``delete``."""
    return _filter_valid(corrections, _CORRECTION_VALIDATION_RULES)


def filter_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that fail validation, with the rejection ``reason``."""
    return _filter_invalid(corrections, _CORRECTION_VALIDATION_RULES)


def find_double_billings(billings: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Find bills that duplicate the patient, hospital and amount of a recent earlier admission.

    Uses each bill's latest delivery and compares it only with the preceding bill, so a run of n
    duplicates yields n - 1 rows. Only a hash and an id per delivery are shuffled to find the few
    candidates that share a stay key; only those are deduplicated and sorted.
    """
    stay_keys = ("patient_id", "hospital", "amount")
    order_cols = ("admission_date", "bill_id")

    def filter_comparable(df: DataFrame) -> DataFrame:
        return (
            df.select(*stay_keys, *order_cols)
            .dropna()
            .filter(is_finite("amount"))
            .filter("amount > 0")
        )

    hashed = filter_comparable(billings).select(
        xxhash64(*stay_keys).alias("stay"), "bill_id"
    )
    has_multiple_bills = expr("min(bill_id) < max(bill_id) AS several")
    duplicate_stays = broadcast_if_small(
        hashed.groupBy("stay").agg(has_multiple_bills).filter("several")
    )
    candidate_ids = broadcast_if_small(
        hashed.join(duplicate_stays, "stay", "semi").select("bill_id").distinct()
    )
    bills = get_latest_deliveries(
        billings.join(candidate_ids, "bill_id", "semi"), *stay_keys, "admission_date"
    )
    pairs = with_previous(filter_comparable(bills), stay_keys, order_cols).selectExpr(
        "bill_id",
        "previous.bill_id AS earlier_bill_id",
        *stay_keys,
        "datediff(admission_date, previous.admission_date) AS days_apart",
    )
    return pairs.filter(col("days_apart") <= max_days_apart)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``bill_id, is_improper`` from each bill's latest closed review. Ties resolve to improper."""
    closed_reviews = reviews.filter("is_improper IS NOT NULL")
    return get_latest_per_bill(closed_reviews, "reviewed_on", "is_improper").select(
        "bill_id", "is_improper"
    )
