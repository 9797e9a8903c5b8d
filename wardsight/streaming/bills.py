"""Streaming jobs for typed billing records and their corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from wardsight.functions.text import finite_or_null
from wardsight.operators.bills import (
    REGION_MONTH,
    year_month_column,
    filter_usable_bills,
)
from wardsight.operators.detection import (
    BASELINE_KEYS,
    DEFAULT_THRESHOLD,
    moments_to_baseline,
    label,
    aggregate_moments,
    with_statistics,
)
from wardsight.operators.exact_sums import (
    SUMS_SCHEMA,
    add_up,
    compute_exact_terms,
    statistics_from_sums,
)
from wardsight.operators.joins import join_lookup
from wardsight.operators.moments import (
    MOMENTS_TYPE,
    moments,
    pool,
    pool_preceding_moments,
)
from wardsight.plans.ledger import BillLedger
from wardsight.sources.stored_table import KeyedTable, StoredTable
from wardsight.sources.writers import write_part
from wardsight.streaming.job import StreamJob
from wardsight.workspace import checkpoint, create_snapshot

_CURRENT_BILLS_SCHEMA = """bill_id bigint, row_id bigint, amount double, n_deliveries bigint,
                    first_received_at timestamp_ntz, received_at timestamp_ntz"""
_CLOSED_MONTHS_SCHEMA = f"""region string, year_month string, n_on_time bigint, n_late bigint,
                     mean double, stddev double, moments {MOMENTS_TYPE}"""
_DAILY_MOMENTS_SCHEMA = (
    f"region string, month date, received_on date, moments {MOMENTS_TYPE}"
)
_ONLINE_LABELS_SCHEMA = """row_id bigint, region string, month date, received_on date, amount double,
                    n_earlier bigint, z_score double, is_anomaly boolean"""
_STALE_MONTHS_SCHEMA = "region string, month date, outdated_from date"
_LEDGER_SUMS_SCHEMA = f"region string, year_month string, {SUMS_SCHEMA}"
_LEDGER_BASELINE_SCHEMA = (
    "region string, year_month string, n_bills bigint, mean double, stddev double"
)


def deduplicate_bills(billings: DataFrame, folder: str) -> StreamJob:
    """Keep the latest record for each bill. Rows with a null bill ID go to ``unidentified``."""
    spark = billings.sparkSession
    table = KeyedTable(
        spark,
        f"{folder}/bills",
        _CURRENT_BILLS_SCHEMA,
        ["bill_id"],
        _get_latest_deliveries,
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        write_part(
            batch.filter("bill_id IS NULL"), f"{folder}/unidentified", batch_name
        )
        deliveries = batch.filter("bill_id IS NOT NULL").select(
            "bill_id",
            "row_id",
            "received_at",
            finite_or_null(col("amount")).alias("amount"),
            expr("1L AS n_deliveries"),
            expr("received_at AS first_received_at"),
        )
        table.add(batch_name, deliveries)

    return StreamJob(
        billings, folder, process_batch, lambda: table.read().drop("received_at")
    )


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.groupBy("bill_id")
        .agg(
            expr("max(struct(received_at, row_id, amount)) AS last"),
            expr("sum(n_deliveries) AS n_deliveries"),
            expr("min(first_received_at) AS first_received_at"),
        )
        .select("*", "last.*")
    )


def close_months(billings: DataFrame, folder: str, grace_days: int = 30) -> StreamJob:
    """Maintain the baseline of rows received within ``grace_days`` of their admission month's end.

    Late rows are counted and appended to ``late``. Lateness depends on each row's arrival time
    rather than a watermark, so replaying the feed produces the same monthly statistics.
    """
    table = StoredTable(
        billings.sparkSession, f"{folder}/baseline", _CLOSED_MONTHS_SCHEMA
    )
    is_late = f"date(received_at) > date_add(last_day(admission_date), {grace_days})"

    def aggregate_by_month(partials: DataFrame) -> DataFrame:
        pooled = pool(partials, BASELINE_KEYS, expr("sum(n_late) AS n_late"))
        return with_statistics(pooled, "n_on_time")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        bills = filter_usable_bills(batch)
        write_part(
            bills.filter(is_late).select(billings.columns), f"{folder}/late", batch_name
        )
        monthly_stats = (
            bills.withColumn("on_time", expr(f"if({is_late}, NULL, amount)"))
            .groupBy(*REGION_MONTH)
            .agg(
                moments("on_time").alias("moments"),
                expr("count_if(on_time IS NULL) AS n_late"),
            )
        )
        table.fold(
            batch_name,
            monthly_stats.select("region", year_month_column(), "moments", "n_late"),
            aggregate_by_month,
        )

    return StreamJob(
        billings, folder, process_batch, lambda: table.read().drop("moments")
    )


def label_online(
    billings: DataFrame,
    folder: str,
    *,
    min_earlier: int = 5,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Label each bill against the bills of the same region and month received on earlier days.

    Moments are stored per month, region and arrival date. An in-order feed is append-only. An
    out-of-order row changes the baseline of later days in its region and month, so their labels
    are recomputed and appended again. Each batch only records the earliest stale date in
    ``unsettled``, so a backlog of many batches is relabelled just once.
    """
    spark = billings.sparkSession
    day_keys = ["month", "region", "received_on"]
    aggregate_by_day = partial(pool, keys=day_keys)
    moments_table = KeyedTable(
        spark, f"{folder}/days", _DAILY_MOMENTS_SCHEMA, day_keys, aggregate_by_day
    )
    labels = KeyedTable(
        spark,
        f"{folder}/labels",
        _ONLINE_LABELS_SCHEMA,
        ["received_on", "row_id"],
        _get_latest_labels,
    )
    pending_table = StoredTable(spark, f"{folder}/unsettled", _STALE_MONTHS_SCHEMA)

    def label_bills(bills: DataFrame, daily_moments: DataFrame) -> DataFrame:
        baseline = moments_to_baseline(
            pool_preceding_moments(daily_moments, REGION_MONTH, "received_on"),
            min_earlier,
        )
        amounts = bills.select("row_id", *day_keys, "amount")
        scored = label(amounts, baseline, day_keys, threshold=threshold)
        return scored.withColumnRenamed("n_baseline", "n_earlier")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        dated_bills = filter_usable_bills(batch).withColumn(
            "received_on", expr("date(received_at)")
        )
        bills = dated_bills.select("row_id", *day_keys, "amount")
        batch_moments = checkpoint(aggregate_moments(bills, day_keys))
        moments_table.add(batch_name, batch_moments)

        daily_moments = checkpoint(
            moments_table.look_up(batch_moments.select(*REGION_MONTH))
        )
        first_days = batch_moments.groupBy(*REGION_MONTH).agg(
            expr("min(received_on) AS first_day")
        )
        batch_counts = batch_moments.select(*day_keys, expr("moments.n AS n_fresh"))
        joined = join_lookup(
            join_lookup(daily_moments, first_days, REGION_MONTH),
            batch_counts,
            day_keys,
            "left",
        )
        is_stale = "received_on > first_day AND moments.n > coalesce(n_fresh, 0)"
        stale_date = expr(f"if({is_stale}, received_on, NULL) AS outdated_from")
        pending_table.fold(
            batch_name,
            joined.select(*REGION_MONTH, stale_date),
            _get_earliest_stale_dates,
        )
        labels.add(batch_name, label_bills(bills, daily_moments), compact=False)

    def refresh_stale_labels() -> None:
        months = pending_table.read()
        if months.isEmpty():
            return
        change_id = f"settled-{pending_table.last_change()}"
        stale_months = create_snapshot(months.filter("outdated_from IS NOT NULL"))
        if stale_months.n_rows:
            daily_moments = checkpoint(
                moments_table.look_up(stale_months.rows.select(*REGION_MONTH))
            )
            stale_days = join_lookup(daily_moments, stale_months, REGION_MONTH).filter(
                "received_on >= outdated_from"
            )
            n_stale_rows = stale_days.agg(F.sum("moments.n")).first()[0]
            relabel = partial(label_bills, daily_moments=daily_moments)
            labels.revise(change_id, stale_days.select(day_keys), n_stale_rows, relabel)
        else:
            labels.add(
                change_id, spark.createDataFrame([], _ONLINE_LABELS_SCHEMA).limit(0)
            )
        pending_table.rewrite(change_id, lambda months: months.limit(0))

    return StreamJob(billings, folder, process_batch, labels.read, refresh_stale_labels)


def _get_earliest_stale_dates(months: DataFrame) -> DataFrame:
    return months.groupBy(*REGION_MONTH).agg(
        expr("min(outdated_from) AS outdated_from")
    )


def _get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each row's latest label. Baselines only grow, so it has the highest ``n_earlier``."""
    label_struct = struct("n_earlier", *REGION_MONTH, "amount", "z_score", "is_anomaly")
    keys = "received_on", "row_id"
    # Repartition first: a task rarely has duplicate keys, so a map-side sort would save nothing.
    latest = (
        labels.repartition(*keys)
        .groupBy(*keys)
        .agg(F.max(label_struct).alias("latest"))
    )
    return latest.select(*keys, "latest.*")


def merge_corrections(
    corrections: DataFrame, billings: DataFrame, folder: str
) -> StreamJob:
    """Apply corrections to a ``BillLedger`` initialized from ``billings`` and update its baseline.

    Each batch looks up only the bills it corrects, subtracts their old amounts from the exact
    sums and adds their new amounts.
    """
    spark = corrections.sparkSession
    ledger = BillLedger(spark, folder)
    sums = StoredTable(spark, f"{folder}/sums", _LEDGER_SUMS_SCHEMA)
    baseline = StoredTable(spark, f"{folder}/baseline", _LEDGER_BASELINE_SCHEMA)

    def compute_terms(bills: DataFrame, sign: int = 1) -> DataFrame:
        amounts = filter_usable_bills(bills).select(
            "region", year_month_column(), "amount"
        )
        return compute_exact_terms(amounts, BASELINE_KEYS, sign)

    def update_baseline(change_id: str, deltas: DataFrame) -> None:
        sums.fold(change_id, deltas, partial(add_up, keys=BASELINE_KEYS))
        baseline.rewrite(
            change_id,
            lambda _: statistics_from_sums(sums.read(), BASELINE_KEYS, "n_bills"),
        )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        ledger.correct(batch_name, batch)
        before = ledger.found_by(batch_name, batch)
        after = ledger.left_by(batch_name, batch)
        update_baseline(
            batch_name, compute_terms(after).union(compute_terms(before, sign=-1))
        )

    if baseline.needs("initial"):
        ledger.initialize(billings)
        update_baseline("initial", compute_terms(ledger.current()))
    return StreamJob(corrections, folder, process_batch, baseline.read)
