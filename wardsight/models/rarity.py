"""Unsupervised multivariate outlier scoring for bills.

This is a histogram-based outlier score (Goldstein and Dengel, 2012) with conditional histograms:
each aspect of a bill is scored against the *other* bills that share its context. Sparse contexts
are smoothed towards the wider context, so a bill does not look typical just because it is alone in
its group. The amount's magnitude is scored by its distance from that of similar stays, uncapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, struct

from wardsight.operators.joins import join_lookup
from wardsight.operators.ranking import log_bin
from wardsight.workspace import Snapshot, checkpoint, create_snapshot

# Maps each aspect to the column it scores and the context columns it is conditioned on.
ASPECTS = {
    "amount_kind": ("amount_kind", ()),
    "stay": ("stay_band", ("medical_condition", "admission_type")),
    "age": ("age_band", ("medical_condition",)),
    "gender": ("gender", ()),
    "condition": ("medical_condition", ("gender",)),
    "admission_type": ("admission_type", ("medical_condition",)),
    "insurer": ("insurer", ("region",)),
    "hospital": ("hospital", ()),
    "region": ("region", ("hospital",)),
}
# The expected log amount starts from the global mean and is refined by each prefix of these columns.
_PRICE_CONTEXT = ("medical_condition", "admission_type", "stay_band")

# Pseudo-count given to the wider context when smoothing a narrower one.
_PRIOR_BILLS = 5
_MIN_STDDEV = 0.1

_AMOUNT_KIND_SQL = """CASE WHEN NOT abs(amount) < double('Infinity') THEN 'not finite'
                ELSE string(int(sign(amount))) END"""


def with_outlier_scores(billings: DataFrame) -> DataFrame:
    """Add ``outlier_score``, its components such as ``age_surprise``, and its ``main_reason``.

    A surprise is the log ratio of a typical value's probability to that of the bill's value, so a
    fully typical bill scores 0. Every row is scored: missing or invalid values count as rare values.
    """
    stays = billings.withColumn("nights", datediff("discharge_date", "admission_date"))
    binned = stays.withColumns(
        {
            "amount_kind": expr(_AMOUNT_KIND_SQL),
            "magnitude": expr(
                "if(abs(amount) < double('Infinity'), ln(abs(amount)), NULL)"
            ),
            "stay_band": log_bin("nights", 2),
            "age_band": expr("floor(age / 10)"),
        }
    )
    scored = _with_amount_surprise(binned)
    surprises = _compute_surprises(binned)
    for aspect, (value_col, context_cols) in ASPECTS.items():
        keyed = scored.withColumn(
            "cell", expr(_null_safe_hash_sql(aspect, value_col, *context_cols))
        )
        joined = (
            join_lookup(keyed, surprises, ["cell"], "left")
            .drop("cell")
            .fillna({"surprise": 0.0})
        )
        scored = joined.withColumnRenamed("surprise", f"{aspect}_surprise")

    names = ["amount", *ASPECTS]
    surprise_cols = [f"{name}_surprise" for name in names]
    reasons = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS name)" for name in names
    )
    return scored.selectExpr(
        *billings.columns,
        f"{' + '.join(surprise_cols)} AS outlier_score",
        f"greatest({reasons}).name AS main_reason",
        *surprise_cols,
    )


def _compute_surprises(binned: DataFrame) -> Snapshot:
    """Compute ``surprise`` per ``cell`` (aspect, value and context), keeping only positive ones."""
    observation_exprs = (
        f"""struct('{aspect}' AS aspect, {_null_safe_hash_sql(aspect, *context_cols)} AS context,
                   {_null_safe_hash_sql(aspect, value_col)} AS value,
                   {_null_safe_hash_sql(aspect, value_col, *context_cols)} AS cell)"""
        for aspect, (value_col, context_cols) in ASPECTS.items()
    )
    observations = binned.selectExpr(f"inline(array({', '.join(observation_exprs)}))")
    cell_counts = checkpoint(
        observations.groupBy(observations.columns).agg(expr("count(*) AS n"))
    )

    def with_total(df: DataFrame, key: str, total_col: str) -> DataFrame:
        return join_lookup(
            df, cell_counts.groupBy(key).agg(F.sum("n").alias(total_col)), [key]
        )

    counts = with_total(
        with_total(cell_counts, "aspect", "n_bills"), "value", "n_value"
    )
    probability_sql = f"(n - 1 + {_PRIOR_BILLS} * n_value / n_bills) / (n_context - 1 + {_PRIOR_BILLS})"
    probabilities = checkpoint(
        with_total(counts, "context", "n_context").withColumn(
            "p", expr(probability_sql)
        )
    )
    mean_log_p = probabilities.groupBy("aspect").agg(
        expr("sum(n * ln(p)) / sum(n) AS usual")
    )
    surprises = join_lookup(probabilities, mean_log_p, ["aspect"]).selectExpr(
        "cell", "usual - ln(p) AS surprise"
    )
    return create_snapshot(surprises.filter("surprise > 0"))


def _with_amount_surprise(binned: DataFrame) -> DataFrame:
    """Add ``amount_surprise``: half the squared standardized residual of the log amount."""
    depths = range(1, len(_PRICE_CONTEXT) + 1)
    keys = [
        _null_safe_hash_sql(f"depth {depth}", *_PRICE_CONTEXT[:depth])
        for depth in depths
    ]
    context_stats = create_snapshot(
        binned.filter("magnitude IS NOT NULL")
        .selectExpr(
            "magnitude", f"posexplode(array({', '.join(keys)})) AS (place, context)"
        )
        .groupBy("place", "context")
        .agg(
            expr("count(*) AS n"),
            expr("sum(magnitude) AS total"),
            expr("var_pop(magnitude) AS variance"),
        ),
        sums=struct(
            *(
                expr(f"nvl(sum(if(place = {len(keys) - 1}, {term}, 0)), 0)")
                for term in ("n", "total", "n * variance", "n - 1")
            )
        ),
    )
    n, total, sum_squares, dof = context_stats.measures["sums"]
    variance = max(sum_squares / dof if dof else 1.0, _MIN_STDDEV**2)

    leave_one_out_mean = (
        (total - col("magnitude")) / (n - 1) if n > 1 else col("magnitude")
    )
    smoothed_mean_sql = (
        f"(total - magnitude + {_PRIOR_BILLS} * expected) / (n - 1 + {_PRIOR_BILLS})"
    )
    df = binned.withColumn("expected", leave_one_out_mean)
    for key in keys:
        joined = join_lookup(
            df.withColumn("context", expr(key)), context_stats, ["context"], "left"
        )
        df = joined.select(*binned.columns, expr(smoothed_mean_sql).alias("expected"))
    surprise = expr(f"coalesce(pow(magnitude - expected, 2) / {2 * variance}D, 0D)")
    return df.withColumn("amount_surprise", surprise)


def _null_safe_hash_sql(name: str, *columns: str) -> str:
    """Build SQL for a hash with a null indicator per column, since ``xxhash64`` skips nulls."""
    return f"xxhash64('{name}'{''.join(f', {column} IS NULL, {column}' for column in columns)})"
