"""Filter pages by URL using allowlist/blocklist rules and mined association rules.

Listed rules specify a host and a path prefix. Mined rules are itemsets of URL tokens that predict
bad pages: FP-growth finds the itemsets that are frequent among labelled bad URLs, and those with
insufficient support or confidence across all labelled URLs are pruned. Both rule tables can be of
any size and are matched to the distinct URLs with equi-joins: listed rules on host suffix, and
mined rules through an inverted index keyed on each itemset's rarest token.

FP-growth mines only the short itemsets. Those below the confidence threshold are then extended one
token at a time until no frequent itemsets remain.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    transform,
    translate,
)

from wardsight.operators.joins import join_lookup
from wardsight.workspace import Snapshot, checkpoint, create_snapshot, write_aside

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_GROUP_TOKENS = 3
_SEED_TOKENS = 3


def url_host(url: Column | str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str = "url") -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str = "url") -> Column:
    """Extract distinct lowercase alphanumeric tokens, prefixed by URL part (``host:casino``)."""

    def tokenize_part(prefix: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(_TOKEN_PATTERN), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.7,
    min_urls: int = 8,
) -> DataFrame:
    """Mine blocking rules (``tokens, key, support, confidence``) from all ``url, is_bad`` rows.

    A rule can have any number of tokens; ``key`` is the rarest. The bad URLs containing all its
    tokens must number at least ``min_urls`` and make up at least ``min_support`` of the labelled
    URLs and ``min_confidence`` of the matching URLs. Supersets of other rules are omitted. Rows
    with nulls are dropped, duplicates count once, and empty input yields no rules.
    """
    deduplicated = labelled_urls.select("url", "is_bad").dropna().distinct()
    urls = create_snapshot(deduplicated.withColumn("url_tokens", url_tokens()))
    min_count = max(math.ceil(min_support * urls.n_rows), min_urls, 1)
    agg_exprs = expr("count(*) AS n_urls"), expr("count_if(is_bad) AS n_bad")
    is_frequent = col("n_bad") >= min_count

    postings = urls.rows.select("url", "is_bad", explode("url_tokens").alias("token"))
    frequent_tokens = create_snapshot(
        postings.groupBy("token").agg(*agg_exprs).filter(is_frequent)
    )
    bad_urls = join_lookup(
        postings.filter("is_bad"), frequent_tokens, ["token"], "semi"
    ).groupBy("url")
    transactions = bad_urls.agg(sort_array(collect_list("token")).alias("tokens"))
    transactions = checkpoint(transactions)

    def count_support(itemsets: DataFrame) -> DataFrame:
        items = join_lookup(
            itemsets.withColumn("token", explode("tokens")), frequent_tokens, ["token"]
        )
        keyed = items.groupBy("tokens").agg(
            expr("min(struct(n_urls, token)).token AS key")
        )
        return (
            _matches(urls.rows, keyed)
            .groupBy("tokens", "key")
            .agg(*agg_exprs)
            .filter(is_frequent)
        )

    seed_itemsets = write_aside(
        count_support(_mine_frequent_itemsets(transactions, min_count, _SEED_TOKENS))
    )
    is_confident = expr("n_bad / n_urls") >= min_confidence
    levels = [seed_itemsets.filter(size("tokens") == 1)]
    while (frontier := create_snapshot(levels[-1].filter(~is_confident))).n_rows:
        if len(levels) < _SEED_TOKENS:
            candidates = seed_itemsets.filter(size("tokens") == len(levels) + 1)
        else:
            candidates = write_aside(
                count_support(_extend_itemsets(transactions, frontier, min_count))
            )
        levels.append(write_aside(_prune_redundant_itemsets(candidates, frontier)))
    rules = reduce(DataFrame.unionByName, levels).filter(is_confident)
    return rules.select(
        "tokens",
        "key",
        (col("n_bad") / max(urls.n_rows, 1)).alias("support"),
        expr("n_bad / n_urls AS confidence"),
    )


def evaluate_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id, host, path``, the listed ``rule``, ``verdict`` and ``mined_rule`` per row.

    ``listed_rules`` has columns ``host, path, verdict``. A listed rule matches URLs on its host or
    any subdomain whose path starts with the rule's path. The longest match takes precedence, with
    ties going to ``block``. If no listed rule matches, a page is blocked when its URL contains all
    tokens of a mined rule (the highest-confidence one is reported) and allowed otherwise. A URL
    that is null or lacks ``://`` has an empty host and path, and is allowed. URLs are never
    truncated. Duplicate rows are preserved, empty input yields empty output, and other columns are
    ignored.
    """
    pages = pages.select("page_id", "url")
    urls = pages.select("url").distinct()
    listed_matches = _match_listed_rules(urls, listed_rules).selectExpr(
        "url", "struct(length(rule) AS length, verdict, rule) AS listed"
    )
    mined_matches = _matches(
        urls.withColumn("url_tokens", url_tokens()), mined_rules
    ).selectExpr(
        "url", "struct(confidence, support, array_join(tokens, ' ') AS rule) AS mined"
    )
    best_matches = (
        listed_matches.unionByName(mined_matches, allowMissingColumns=True)
        .groupBy("url")
        .agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )
    return join_lookup(pages, best_matches, ["url"], "left").select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        "listed.rule",
        expr(
            "coalesce(listed.verdict, if(mined IS NULL, 'allow', 'block')) AS verdict"
        ),
        expr("mined.rule AS mined_rule"),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _mine_frequent_itemsets(
    transactions: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Find all itemsets of up to ``max_tokens`` tokens in at least ``min_count`` transactions.

    FP-growth has no itemset size limit, so a few URLs sharing forty tokens would cause a
    combinatorial explosion. Long transactions are therefore split into token groups, with one
    basket per combination of ``max_tokens`` groups. This bounds the itemset size while keeping
    every small itemset in at least one basket. Support can be overcounted, so the result may also
    include infrequent itemsets.
    """
    n_groups_sql = f"greatest(int(ceil(size(tokens) / {_GROUP_TOKENS})), {max_tokens})"
    baskets = transactions.selectExpr(
        "tokens", "slice(tokens, 1, 0) AS items", "-1 AS group"
    )
    for n_remaining in range(max_tokens, 0, -1):
        next_group = expr(
            f"explode(sequence(group + 1, {n_groups_sql} - {n_remaining}))"
        )
        group_tokens_sql = (
            f"slice(tokens, group * {_GROUP_TOKENS} + 1, {_GROUP_TOKENS})"
        )
        baskets = baskets.withColumn("group", next_group)
        baskets = baskets.withColumn("items", expr(f"items || {group_tokens_sql}"))
    baskets = create_snapshot(baskets.select("items"))
    if baskets.n_rows < min_count:
        return transactions.select("tokens").limit(0)
    n_partitions = int(
        transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / baskets.n_rows, numPartitions=n_partitions
    )
    itemsets = fp_growth.fit(baskets.rows).freqItemsets.filter(
        size("items") <= max_tokens
    )
    return itemsets.select(sort_array("items").alias("tokens"))


def _extend_itemsets(
    transactions: DataFrame, itemsets: Snapshot, min_count: int
) -> DataFrame:
    """Extend itemsets by one later-sorting token, keeping those with support >= ``min_count``."""
    matches = _matches(transactions.selectExpr("tokens AS url_tokens"), itemsets)
    extensions = matches.selectExpr("tokens", "explode(url_tokens) AS token").filter(
        "token > element_at(tokens, -1)"
    )
    candidates = extensions.groupBy(
        expr("array_append(tokens, token) AS tokens")
    ).count()
    return candidates.filter(col("count") >= min_count).select("tokens")


def _prune_redundant_itemsets(candidates: DataFrame, frontier: Snapshot) -> DataFrame:
    """Keep candidates whose immediate subsets are all in ``frontier`` and match more good URLs.

    A token that excludes no good URL cannot raise the confidence of its itemset or of any superset,
    so pruning such itemsets loses no rules.
    """
    subsets = candidates.withColumn("part", expr("explode(tokens)")).withColumn(
        "part", expr("array_remove(tokens, part)")
    )
    subset_counts = frontier.rows.selectExpr(
        "tokens AS part", "n_urls - n_bad AS n_good"
    )
    valid = join_lookup(subsets, subset_counts, ["part"]).filter(
        "n_good > n_urls - n_bad"
    )
    return (
        valid.groupBy(candidates.columns)
        .count()
        .filter("count = size(tokens)")
        .drop("count")
    )


def _matches(urls: DataFrame, rules: DataFrame | Snapshot) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``url_tokens``."""
    candidates = join_lookup(
        urls.withColumn("key", explode("url_tokens")), rules, ["key"]
    )
    return candidates.filter("size(array_except(tokens, url_tokens)) = 0")


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return ``url, rule, verdict`` for every rule that matches on host suffix and path prefix."""
    rules = create_snapshot(
        listed_rules.selectExpr(
            "host AS suffix", "path AS prefix", "host || path AS rule", "verdict"
        ),
        depth=expr("coalesce(max(size(split(suffix, '[.]'))), 1)"),
    )
    suffixes_sql = f"""transform(sequence(1, least(size(labels), {rules.measures["depth"]})),
        n -> array_join(slice(labels, -n, n), '.'))"""
    hosts = urls.select("url", split(url_host(), "[.]").alias("labels"))
    candidates = join_lookup(
        hosts.selectExpr("url", f"explode({suffixes_sql}) AS suffix"), rules, ["suffix"]
    )
    return candidates.filter(startswith(url_path(), "prefix"))
