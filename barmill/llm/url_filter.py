"""Filter URLs with a curated list and with association rules mined from labelled URLs.

FP-growth finds the token combinations associated with unwanted pages. Both kinds of rule are
matched by joining a few keys per URL to an inverted index, so the cost per URL does not grow with
the number of rules. Everything runs in the JVM.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from barmill.llm.frames import text_or_empty
from barmill.runtime import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# The label as a basket item. Every URL token contains a colon, so none can collide with it.
_UNWANTED_LABEL = "unwanted"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for turning a token itemset into a blocking rule.

    An itemset must occur in at least ``min_count`` unwanted URLs, which must make up at least
    ``min_support`` of all labelled URLs and ``min_confidence`` of those containing it. FP-growth
    enumerates every subset of a frequent basket, so baskets with more than ``basket_size`` tokens
    are mined with joins instead. ``basket_size`` affects performance only, not the rules found.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.8
    basket_size: int = 10


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct host, path and query tokens, such as ``host:casino``, excluding numbers."""

    def tokenize_part(part_name: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def build_curated_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A table of (host, path, verdict) from entries like ``{"example.com/en/": "block"}``."""
    entries = []
    for rule, verdict in verdicts.items():
        if verdict not in ("allow", "block"):
            raise ValueError(
                f"the verdict on {rule} must be 'allow' or 'block', not {verdict!r}"
            )
        host, slash, path = rule.partition("/")
        entries.append(struct(lit(host.lower()), lit(slash + path), lit(verdict)))
    rules_array = array(*entries).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(rules_array))


def mine_rules(
    labelled_urls: DataFrame, rule: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules (tokens, index_token, support, confidence) from (url, unwanted) rows.

    Examples are deduplicated and those with nulls are ignored. Empty input yields no rules. A rule
    that is a superset of another is dropped as redundant. Each rule is indexed by its rarest token.
    """
    examples = (
        labelled_urls.select("url", col("unwanted").cast("boolean")).dropna().distinct()
    )
    examples = materialize(
        examples.withColumn("tokens", url_tokens("url")), "url-examples"
    )
    n_examples = examples.count()
    min_count = max(rule.min_count, rule.min_support * n_examples)
    postings = examples.select("url", "unwanted", explode("tokens").alias("token"))
    counts = postings.groupBy("token").agg(
        count("*").alias("n_urls"), count_if("unwanted").alias("n_unwanted")
    )
    frequent_tokens = materialize(
        counts.filter(col("n_unwanted") >= min_count), "url-tokens"
    )

    # Exclude single-token rules from the baskets, since any superset of them is redundant.
    is_rule = col("n_unwanted") / col("n_urls") >= rule.min_confidence
    by_url = postings.join(frequent_tokens.filter(~is_rule), "token").groupBy(
        "url", "unwanted"
    )
    baskets = by_url.agg(
        sort_array(collect_list("token")).alias("held"),
        (count("*") > rule.basket_size).alias("is_long"),
    )
    baskets = materialize(baskets.drop("url"), "url-baskets")
    # A rule that occurs in no long unwanted basket has its full support, and at least the same
    # confidence, in the short baskets. The two searches together therefore find every rule.
    candidate_dfs = [
        frequent_tokens.filter(is_rule).select(array("token").alias("tokens")),
        _mine_associations(
            baskets.filter("NOT is_long"), min_count, rule.min_confidence
        ),
        *_mine_long_basket_associations(baskets, min_count, rule.min_confidence),
    ]
    candidates = functools.reduce(DataFrame.union, candidate_dfs)

    candidate_tokens = candidates.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    rarest_token = F.min(struct("n_urls", "token"))["token"].alias("index_token")
    candidates = materialize(
        candidate_tokens.groupBy("tokens").agg(rarest_token), "url-proposals"
    )
    matches = _join_matching_rules(
        examples.selectExpr("unwanted", "tokens AS held"), candidates
    )
    rule_stats = matches.groupBy("tokens", "index_token").agg(
        (count_if("unwanted") / n_examples).alias("support"),
        (count_if("unwanted") / count("*")).alias("confidence"),
    )
    confident_rules = materialize(
        rule_stats.filter(col("confidence") >= rule.min_confidence), "url-counts"
    )
    subset_pairs = _join_matching_rules(
        confident_rules.select(col("tokens").alias("held")), confident_rules
    )
    redundant_rules = subset_pairs.filter(size("held") > size("tokens")).select(
        col("held").alias("tokens")
    )
    return materialize(
        confident_rules.join(redundant_rules, "tokens", "left_anti"), "url-rules"
    )


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return one row per page: page_id, url, host, path, rule, verdict, mined_rule and confidence.

    A curated rule matches its host and all subdomains by path prefix. The longest match is reported
    in ``rule`` and sets the verdict, with ties going to block. Otherwise a page is blocked if it
    contains all tokens of a mined rule, and the highest-confidence match is reported.
    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows
    and null ids are classified like any other row.
    """
    # Use a composite key of id and URL so that no host or URL can become a hot key.
    keyed = pages.select(struct("page_id", "url").alias("page"))
    parsed = keyed.withColumns(
        {"host": url_host("page.url"), "path": url_path("page.url")}
    )
    mined_matches = _join_matching_rules(
        keyed.withColumn("held", url_tokens("page.url")), mined_rules
    )
    best_mined = mined_matches.groupBy("page").agg(
        F.max(struct("confidence", "tokens")).alias("mined")
    )
    best_curated = _find_most_specific_rules(parsed, curated_rules)
    joined = parsed.join(best_curated, "page", "left").join(best_mined, "page", "left")
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return joined.select(
        "page.*",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", mined_verdict).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(text_or_empty(url), _URL_PATTERN, group)


def _mine_associations(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth and return the sorted antecedent ``tokens`` of rules that predict the label."""
    items = when(col("unwanted"), array_append("held", _UNWANTED_LABEL)).otherwise(
        col("held")
    )
    baskets = baskets.select(items.alias("items"))
    n_baskets = baskets.count()
    if n_baskets < max(min_count, 1):
        return baskets.limit(0).selectExpr("items AS tokens")
    # FP-growth rounds the support back up to a count, so lower it to absorb floating-point error.
    min_support = min_count / n_baskets * (1 - 1e-12)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    blocking_rules = model.associationRules.filter(
        array_contains("consequent", _UNWANTED_LABEL)
    )
    return blocking_rules.select(sort_array("antecedent").alias("tokens"))


def _mine_long_basket_associations(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield, level by level, the minimal itemsets in long unwanted baskets that predict the label.

    Itemsets are counted over all baskets and extended one token at a time until none remain. An
    itemset is pruned if one of its tokens excludes no wanted URL, since any rule containing it is
    as good without that token. Tokens that always co-occur, or that nest like path segments, are
    therefore never extended beyond pairs.
    """
    if baskets.filter("is_long AND unwanted").isEmpty():
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_unwanted", "n_wanted", "n_long")
    ]
    is_rule = (
        col("n_unwanted") / (col("n_unwanted") + col("n_wanted")) >= min_confidence
    )
    # A branch aggregates the baskets that contain ``tokens`` and share the same suffix, ``rest``.
    branches = baskets.groupBy(col("held").alias("rest")).agg(
        count_if("unwanted").alias("n_unwanted"),
        count_if(~col("unwanted")).alias("n_wanted"),
        count_if(col("unwanted") & col("is_long")).alias("n_long"),
    )
    branches = _extend_itemsets(
        branches.withColumn("tokens", array().cast("array<string>"))
    )
    frontier = materialize(branches.groupBy("tokens").agg(*sum_exprs), "url-sets")
    while not frontier.isEmpty():
        extendable = branches.filter("size(rest) > 0").join(
            frontier, "tokens", "left_semi"
        )
        branches = _extend_itemsets(
            materialize(
                extendable.groupBy("tokens", "rest").agg(*sum_exprs), "url-branches"
            )
        )
        itemsets = branches.groupBy("tokens").agg(*sum_exprs)
        itemsets = itemsets.filter(
            (col("n_unwanted") >= min_count) & (col("n_long") > 0)
        )
        itemsets = materialize(
            _prune_redundant_itemsets(itemsets, frontier), "url-sets"
        )
        yield itemsets.filter(is_rule).select("tokens")
        frontier = itemsets.filter(~is_rule)


def _extend_itemsets(branches: DataFrame) -> DataFrame:
    """Explode each branch into one row per token in ``rest``, appending it to ``tokens``."""
    exploded = branches.select("*", posexplode("rest").alias("at", "token"))
    updated_columns = {
        "tokens": array_append("tokens", col("token")),
        "rest": F.slice("rest", col("at") + 2, size("rest")),
    }
    return exploded.withColumns(updated_columns).drop("at", "token")


def _prune_redundant_itemsets(itemsets: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep k-itemsets whose (k-1)-subsets are all in ``parents`` and match more wanted URLs."""
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    parent_counts = parents.selectExpr("tokens AS part", "n_wanted AS n_wider")
    joined = itemsets.withColumn("part", explode(subsets)).join(parent_counts, "part")
    required_token_counts = (
        joined.filter("n_wider > n_wanted").groupBy(*itemsets.columns).count()
    )
    return required_token_counts.filter(col("count") == size("tokens")).drop("count")


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``held`` column."""
    probes = df.withColumn("index_token", explode("held"))
    return probes.join(rules, "index_token").filter(
        size(array_except("tokens", "held")) == 0
    )


def _find_most_specific_rules(parsed: DataFrame, curated_rules: DataFrame) -> DataFrame:
    rule_name = concat("host", "path")
    index = curated_rules.select(
        col("host").alias("domain"),
        col("path").alias("prefix"),
        struct(
            length(rule_name).alias("length"), "verdict", rule_name.alias("rule")
        ).alias("fit"),
    )
    max_depth = curated_rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = array(
        *[substring_index("host", ".", -n) for n in range(1, max_depth + 1)]
    )
    probes = parsed.withColumn("domain", explode(array_distinct(domains)))
    matches = probes.join(index, "domain").filter(startswith("path", "prefix"))
    return matches.groupBy("page").agg(F.max("fit").alias("fit"))
