"""Mix sources to target weights using quality-weighted sampling.

Each source gets a word budget. The source is first repeated for complete epochs, and the remaining
budget is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each
document's sampling key is an exponential variate divided by its quality weight, and documents are
selected in key order while their cumulative size fits the budget.

The cumulative sum never moves a whole source into one task. Sizes are aggregated per key bucket,
and only the bucket containing the budget cutoff is sorted. This yields one boundary key per source,
so the texts are never shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    sequence,
    struct,
    when,
)

from wardsight.functions.draws import DEFAULT_SEED, uniform
from wardsight.llm.findings import expand_struct
from wardsight.llm.texts import per_text, to_utf8_bytes
from wardsight.operators.joins import join_lookup
from wardsight.operators.ranking import with_histogram_bins, with_global_row_number
from wardsight.workspace import checkpoint, create_snapshot, write_aside

_MIN_QUALITY = 1e-6
_BUCKET_RESOLUTION = 256
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` has one ``source, weight`` row per source; unlisted sources are excluded. The total
    budget is ``share`` times the corpus word count, split across sources by weight. Each source is
    capped at ``max_epochs`` times its own word count, and the excess is redistributed. ``quality``
    is a column of document weights; null, NaN and values below 1e-6 are treated as 1e-6. The
    default quality weight favors documents with fewer symbols and repeated bigrams.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: float = 3.0
    quality: Column | None = None
    seed: int = DEFAULT_SEED


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to ``period`` round-robin to sources sorted by code point, nulls last."""
    ranked = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    return ranked.select("source", ((col("place") - 1) % period + 1).alias("weight"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target`` and the number of ``copies`` per row.

    Documents are never truncated, so a source misses its target by at most half a document. Rows
    with the same id and text share a sampling key and count as one document for this bound. A null
    source is treated like any other. Texts without words have size 0 and no copies. Sampling is
    deterministic: the random draw depends only on the seed, id and text. Empty input gives empty
    output, and other columns are ignored.
    """
    keyed_docs = write_aside(_assign_sampling_keys(docs, config, col("doc_id")))
    plan = _with_copy_counts(
        keyed_docs, _compute_sampling_boundaries(keyed_docs, config)
    )
    return plan.selectExpr(
        "doc AS doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents with all columns, each repeated by its ``plan_mix`` copy count."""
    keyed_docs = _assign_sampling_keys(docs, config, struct("*"))
    keyed_ids = write_aside(_assign_sampling_keys(docs, config, col("doc_id")))
    sampled = _with_copy_counts(
        keyed_docs, _compute_sampling_boundaries(keyed_ids, config)
    ).filter("copies > 0")
    return sampled.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to rows of ``source, source_size``.

    Each target is the source's weight times a shared scale factor, up to its cap. Each iteration
    raises the scale to redistribute the capped sources' excess, until no more sources are capped.
    """
    weights = config.weights.selectExpr("source", "double(weight)")
    sources = create_snapshot(
        join_lookup(source_sizes, weights, ["source"], "left").fillna({"weight": 0.0}),
        words=expr("coalesce(sum(source_size), 0)"),
        invalid=expr("count_if(weight < 0 OR weight = double('inf'))"),
    )
    if sources.measures["invalid"] or min(config.share, config.max_epochs) < 0:
        raise ValueError(
            "weights, share and max_epochs must be finite and not negative"
        )
    budget = config.share * sources.measures["words"]
    cap = col("source_size") * float(config.max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        capped_words, uncapped_weight = sources.rows.agg(
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (budget - capped_words * config.max_epochs) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(col("weight") * scale, cap)
            return sources.rows.select("source", "source_size", target.alias("target"))
        scale = next_scale


def _assign_sampling_keys(
    docs: DataFrame, config: MixConfig, payload: Column
) -> DataFrame:
    """Return ``source, size, key`` per document, with ``payload`` aliased as ``doc``."""
    metrics = per_text(_measure_size_and_quality, "size bigint, plainness double")(
        to_utf8_bytes()
    )
    with_metrics = docs.select(
        payload.alias("doc"),
        "source",
        (-log1p(-uniform(config.seed, "doc_id", "text"))).alias("draw"),
        *(
            []
            if config.quality is None
            else [config.quality.cast("double").alias("quality")]
        ),
        expand_struct(metrics),
    )
    quality = nanvl("plainness" if config.quality is None else "quality", lit(0.0))
    key = col("draw") / greatest(quality, lit(_MIN_QUALITY))
    return with_metrics.select("doc", "source", "size", key.alias("key"))


def _measure_size_and_quality(text: bytes) -> tuple[int, float]:
    """Return the word count and a weight in [0, 1] that penalizes symbols and repetition."""
    words = text.split()
    if not words:
        return 0, 0.0
    bigram_diversity = (len(set(zip(words, words[1:]))) + 1) / len(words)
    return (
        len(words),
        (bigram_diversity * len(text.translate(None, _NON_LETTER_BYTES)) / len(text))
        ** 2,
    )


def _compute_sampling_boundaries(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's target, complete ``epochs`` and the key at which its budget runs out.

    ``takes_boundary`` is true if including the boundary document brings the total closer to target.
    """
    source_sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpoint(
        compute_source_targets(source_sizes, config)
        .withColumn("epochs", expr("floor(target / greatest(source_size, 1))"))
        .withColumn("rest", expr("greatest(target - epochs * source_size, 0)"))
    )
    nonempty = keyed_docs.filter("size > 0").select("source", "key", "size")
    bucketed = with_histogram_bins(
        nonempty, ["source"], "key", resolution=_BUCKET_RESOLUTION
    )
    bucket_sizes = bucketed.groupBy("source", "below").agg(F.sum("size").alias("size"))
    bucket_sizes = join_lookup(
        bucket_sizes, targets.select("source", "rest"), ["source"]
    )
    cutoff_buckets = _find_budget_cutoff(bucket_sizes, "below").select(
        "source", "below", "rest"
    )
    candidates = join_lookup(bucketed, cutoff_buckets, ["source", "below"])
    key_sizes = candidates.groupBy("source", "rest", "key").agg(
        F.sum("size").alias("size")
    )
    boundaries = _find_budget_cutoff(key_sizes, "key").selectExpr(
        "source", "key AS boundary", "size < 2 * rest AS takes_boundary"
    )
    return join_lookup(targets, boundaries, ["source"], "left")


def _find_budget_cutoff(sizes: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first row that exceeds the budget, with the budget left as ``rest``."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    return sizes.withColumn("rest", col("rest") - preceding_size).filter(
        "0 <= rest AND rest < size"
    )


def _with_copy_counts(keyed_docs: DataFrame, boundaries: DataFrame) -> DataFrame:
    is_sampled = "key < boundary OR (key = boundary AND takes_boundary)"
    copies = expr(f"if(size = 0, 0, epochs + if({is_sampled}, 1, 0))")
    return join_lookup(keyed_docs, boundaries, ["source"]).withColumn("copies", copies)
