"""Allow or block URLs using a site list and association rules mined from labelled URLs.

Each URL is represented as a set of host, path and query tokens. FP-growth finds frequent itemsets of tokens and
verdicts. Itemsets that meet the support and confidence thresholds become rules, unless a more general rule is at least
as confident (Liu, Hsu and Ma, 1998). Rules are indexed by their rarest token, so each URL is joined only to candidate
rules.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.frames import (
    Materializer,
    join_skewed_lookup,
    store,
    temporary_tables,
    unique_column_name,
    usually_small,
)
from cordonlens.llm.words import ascii_lower, split_words
from cordonlens.runtime import create_literal_df, union_all

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_RULES_SCHEMA = (
    "tokens array<string>, verdict string, support double, confidence double"
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    Rules can have any number of tokens. A rule must hold for at least `min_count` URLs, a `min_support` fraction of all
    labelled URLs, and a `min_confidence` fraction of the URLs that contain its tokens.

    FP-growth enumerates every subset of a frequent itemset, so it only handles URLs with up to `basket_tokens` frequent
    tokens. Longer baskets are mined level-wise. This cutoff does not affect the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.95
    basket_tokens: int = 12

    def __post_init__(self):
        if not 0 < self.min_support <= 1:
            raise ValueError("min_support must be above 0 and at most 1")


@dataclass(frozen=True)
class MinedRules:
    """Association rules (`tokens`, `verdict`, `support`, `confidence`) and their token vocabulary, rarest first."""

    vocabulary: list[str]
    rules: DataFrame


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens of a URL, each prefixed with its component, e.g. `host:example`."""

    def tokenize_component(component: str, group: int) -> Column:
        return F.transform(
            split_words(_url_part(url, group)),
            lambda word: F.concat(F.lit(f"{component}:"), word),
        )

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def match_site_rules(url: Column, site_rules: Sequence[SiteRule]) -> Column:
    """Return the longest matching site rule as a (`rule`, `verdict`) struct, or null. Block rules win ties."""
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    match_exprs = [
        F.when(
            host.endswith(ascii_lower(F.lit(f".{rule.host}")))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            site_rules,
            key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def mine_url_rules(
    labelled_df: DataFrame,
    settings: RuleMiningConfig = RuleMiningConfig(),
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> MinedRules:
    """Mine association rules from the tokens of all rows labelled `allow` or `block`, including duplicate rows.

    Only frequent tokens are collected to the driver. Their number is bounded by the mean token count per URL divided
    by `min_support`.
    """
    examples_df = labelled_df.select(
        url_tokens(F.col(url_col)).alias("tokens"), F.col(verdict_col).alias("verdict")
    )
    exploded_token = F.explode("tokens").alias("token")
    with temporary_tables(labelled_df.sparkSession) as materialize:
        examples_df = materialize(
            examples_df.where(F.col("verdict").isin(ALLOW, BLOCK))
        )
        total_count = examples_df.count()
        min_count = max(
            settings.min_count, math.ceil(settings.min_support * total_count)
        )
        token_counts = dict(
            examples_df.select(exploded_token)
            .groupBy("token")
            .count()
            .where(F.col("count") >= min_count)
            .collect()
        )
        if not token_counts:
            return MinedRules(
                [], create_literal_df(labelled_df.sparkSession, [], _RULES_SCHEMA)
            )
        baskets_df = materialize(
            examples_df.withColumn(
                "tokens", _filter_tokens(F.col("tokens"), token_counts)
            )
        )
        baskets_df = baskets_df.withColumn(
            "long", F.size("tokens") > settings.basket_tokens
        )
        long_basket_itemsets = list(
            _mine_long_basket_itemsets(baskets_df, min_count, materialize)
        )
        itemsets_df = materialize(
            _mine_frequent_itemsets(
                baskets_df, long_basket_itemsets, total_count, min_count
            )
        )
        general_rules_df = _keep_most_general_rules(
            materialize(
                _build_confident_rules(
                    itemsets_df, total_count, settings.min_confidence
                )
            )
        )
        rules_df = store(
            _drop_redundant_rules(general_rules_df, union_all(long_basket_itemsets))
            if long_basket_itemsets
            else general_rules_df
        )
    rule_tokens = [
        row.token for row in rules_df.select(exploded_token).distinct().collect()
    ]
    return MinedRules(
        sorted(rule_tokens, key=lambda token: (token_counts[token], token)), rules_df
    )


def filter_urls(
    pages_df: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    mined: MinedRules | None = None,
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL by the site rules, falling back to the most confident matching mined rule, then to `allow`.

    If `mined` is omitted, rules are mined from the URLs that match a site rule and applied to the rest. Adds `host`,
    `path`, `rule` (the matching site rule) and `verdict`, plus `mined_tokens` and `confidence`, which are set when a
    mined rule determines the verdict. URLs that are null or lack `://` get an empty host and path and are allowed.
    Duplicate rows get the same verdict.
    """
    url = F.col(url_col)
    if mined is None:
        labelled_df = pages_df.select(
            url.alias("url"),
            match_site_rules(url, site_rules)["verdict"].alias("verdict"),
        )
        mined = mine_url_rules(labelled_df)
    site_match_col = unique_column_name(pages_df, "listed")
    tokens_col = unique_column_name(pages_df, "known")
    parsed_df = pages_df.withColumns(
        {
            site_match_col: match_site_rules(url, site_rules),
            tokens_col: _filter_tokens(url_tokens(url), mined.vocabulary),
        }
    )
    is_unlisted = F.col(site_match_col).isNull()
    best_rules_df = store(
        _select_best_rules(
            parsed_df.where(is_unlisted)
            .select(F.col(tokens_col).alias("known"))
            .distinct(),
            mined,
        )
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "host": url_host(url),
            "path": url_path(url),
            "rule": F.col(site_match_col)["rule"],
            "verdict": F.coalesce(
                F.col(site_match_col)["verdict"], match["verdict"], F.lit(ALLOW)
            ),
            "mined_tokens": F.when(is_unlisted, match["tokens"]),
            "confidence": F.when(is_unlisted, match["confidence"]),
        }

    return join_skewed_lookup(
        parsed_df, best_rules_df, {"known": F.col(tokens_col)}, build_output_columns
    ).drop(site_match_col, tokens_col)


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _string_array(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")


def _filter_tokens(tokens: Column, vocabulary: Collection[str]) -> Column:
    return F.sort_array(F.filter(tokens, lambda token: token.isin(*vocabulary)))


def _mine_frequent_itemsets(
    baskets_df: DataFrame,
    long_basket_itemsets: Sequence[DataFrame],
    total_count: int,
    min_count: int,
) -> DataFrame:
    """Return frequent itemsets as `items` (tokens and at most one verdict) and `freq` across all baskets."""
    items = F.when(F.col("long"), _string_array([])).otherwise(
        F.array_append("tokens", F.col("verdict"))
    )
    # Subtract 0.5 so that floating-point rounding cannot raise the effective minimum count.
    itemset_dfs = [
        FPGrowth(minSupport=(min_count - 0.5) / total_count)
        .fit(baskets_df.select(items.alias("items")))
        .freqItemsets
    ]
    for counts_df in long_basket_itemsets:
        itemset_dfs.append(
            counts_df.select("items", (F.col(ALLOW) + F.col(BLOCK)).alias("freq"))
        )
        itemset_dfs += [
            counts_df.select(F.array_append("items", verdict), verdict).toDF(
                "items", "freq"
            )
            for verdict in (ALLOW, BLOCK)
        ]
    # If both methods counted an itemset, keep the larger count: the FP-growth count excludes long baskets.
    merged_df = (
        union_all(itemset_dfs)
        .groupBy(F.sort_array("items").alias("items"))
        .agg(F.max("freq").alias("freq"))
    )
    return merged_df.where(F.col("freq") >= min_count)


def _mine_long_basket_itemsets(
    baskets_df: DataFrame, min_count: int, materialize: Materializer
) -> Iterator[DataFrame]:
    """Yield, level by level, the frequent itemsets in any `long` basket, with per-verdict counts over all baskets.

    Itemsets with a single verdict are not extended, since extra tokens cannot raise their confidence. Redundant
    (`padded`) itemsets are also pruned: they match the same URLs with one token removed, as would all their supersets.
    """
    if baskets_df.where("long").isEmpty():
        return
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    frontier_df = materialize(baskets_df.groupBy("tokens", "long").agg(*verdict_counts))
    frontier_df = frontier_df.withColumns(
        {"items": _string_array([]), "passed": F.lit(0)}
    )
    remaining_tokens = F.posexplode(
        F.slice("tokens", F.col("passed") + 1, F.size("tokens"))
    ).alias("skipped", "token")
    extension_exprs = {
        "items": F.array_append("items", F.col("token")),
        "passed": F.col("passed") + F.col("skipped") + 1,
    }
    verdict_sums = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    extendable_df = None
    while True:
        candidates_df = (
            frontier_df.select("*", remaining_tokens)
            .withColumns(extension_exprs)
            .drop("skipped", "token")
        )
        counts_df = candidates_df.groupBy("items").agg(
            F.max("long").alias("long"), *verdict_sums
        )
        counts_df = materialize(
            _flag_redundant_itemsets(
                counts_df.where(
                    F.col("long") & (F.greatest(ALLOW, BLOCK) >= min_count)
                ),
                extendable_df,
            )
        )
        yield counts_df
        extendable_df = usually_small(counts_df).where(
            ~F.col("padded") & (F.least(ALLOW, BLOCK) > 0)
        )
        if extendable_df.isEmpty():
            return
        frontier_df = materialize(
            candidates_df.join(extendable_df, "items", "left_semi")
        )


def _flag_redundant_itemsets(
    counts_df: DataFrame, extendable_df: DataFrame | None
) -> DataFrame:
    """Flag an itemset as `padded` unless every leave-one-out subset is in `extendable_df` and matches more URLs."""
    if extendable_df is None:
        return counts_df.select("items", ALLOW, BLOCK, F.lit(False).alias("padded"))
    match_count = F.col(ALLOW) + F.col(BLOCK)
    parents_df = extendable_df.select(
        F.col("items").alias("shorter"), match_count.alias("bar")
    )
    joined_df = counts_df.withColumn("shorter", _explode_leave_one_out("items")).join(
        parents_df, "shorter", "left"
    )
    is_redundant = F.count_if(match_count < F.col("bar")) < F.size("items")
    return joined_df.groupBy("items", ALLOW, BLOCK).agg(is_redundant.alias("padded"))


def _drop_redundant_rules(
    rules_df: DataFrame, long_basket_itemsets_df: DataFrame
) -> DataFrame:
    """Drop rules prefixed by a `padded` itemset. They are redundant, and their counts may exclude long baskets."""
    prefixes = F.explode(
        F.transform("tokens", lambda _, index: F.slice("tokens", 1, index + 1))
    )
    redundant_df = rules_df.select("tokens", prefixes.alias("items")).join(
        long_basket_itemsets_df.where("padded"), "items", "left_semi"
    )
    return rules_df.join(redundant_df, "tokens", "left_anti")


def _explode_leave_one_out(tokens_col: str) -> Column:
    return F.explode(
        F.transform(tokens_col, lambda token: F.array_remove(tokens_col, token))
    )


def _build_confident_rules(
    itemsets_df: DataFrame, total_count: int, min_confidence: float
) -> DataFrame:
    verdicts = _string_array([ALLOW, BLOCK])
    verdict_counts_df = itemsets_df.where(F.arrays_overlap("items", verdicts)).select(
        F.array_except("items", verdicts).alias("tokens"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
        F.col("freq").alias("right"),
    )
    rules_df = verdict_counts_df.join(
        itemsets_df.withColumnRenamed("items", "tokens"), "tokens"
    ).select(
        "tokens",
        "verdict",
        (F.col("right") / total_count).alias("support"),
        (F.col("right") / F.col("freq")).alias("confidence"),
    )
    return rules_df.where(F.col("confidence") >= min_confidence)


def _keep_most_general_rules(rules_df: DataFrame) -> DataFrame:
    """Drop a rule if removing one of its tokens gives a rule with equal or higher confidence."""
    parents_df = rules_df.select(
        F.col("tokens").alias("shorter"), "verdict", F.col("confidence").alias("bar")
    )
    redundant_df = rules_df.withColumn(
        "shorter", _explode_leave_one_out("tokens")
    ).join(parents_df, ["shorter", "verdict"])
    redundant_df = redundant_df.where(F.col("confidence") <= F.col("bar")).select(
        "tokens", "verdict"
    )
    return rules_df.join(redundant_df, ["tokens", "verdict"], "left_anti")


def _select_best_rules(token_sets_df: DataFrame, mined: MinedRules) -> DataFrame:
    """Select the best rule for each distinct `known` token set by confidence, then support. Block rules win ties."""
    rarest_token = F.get(
        F.array_intersect(_string_array(mined.vocabulary), "tokens"), 0
    )
    rule_index_df = usually_small(mined.rules).withColumn("token", rarest_token)
    candidates_df = token_sets_df.withColumn("token", F.explode("known")).join(
        rule_index_df, "token"
    )
    matches_df = candidates_df.where(F.size(F.array_except("tokens", "known")) == 0)
    best_rule = F.max(F.struct("confidence", "support", "verdict", "tokens")).alias(
        "best"
    )
    return matches_df.groupBy("known").agg(best_rule).select("known", "best.*")
