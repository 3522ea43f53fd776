"""Classify URLs by host rules, falling back to association rules mined from labelled URLs."""

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by, sum_by
from tallymill.operators.joins import join_dimension
from tallymill.sources.workspace import (
    IterationState,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.95

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*\?([^#]*)"


class HostRule(NamedTuple):
    """An allow or block rule for a `path` prefix on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, line: str) -> "HostRule":
        """A rule from a line like `block example.org/es/`."""
        verdict, target = line.split()
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule starts with {ALLOW} or {BLOCK}: {line}")
        host, slash, path = target.partition("/")
        return cls(verdict, host.lower(), slash + path)


def _extract_url_part(url: Column, pattern: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url.cast("string"), pattern, group), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return F.translate(
        _extract_url_part(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, _HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens in order, such as `host:casino`, normalizing numbers to 0."""

    def tokenize(label: str, part: Column) -> Column:
        normalized = F.regexp_replace(F.lower(part), "[0-9]+", "0")
        words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}0]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{label}:"), word))

    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "query": _extract_url_part(url, _QUERY_PATTERN, 1),
    }
    return F.array_distinct(
        F.concat(*(tokenize(label, part) for label, part in parts.items()))
    )


def with_host_rules(pages: DataFrame, rules: Sequence[HostRule]) -> DataFrame:
    """Return `page_id`, `url`, `host` and `path` with the longest matching `rule` and its `verdict`.

    `rule` and `verdict` are null if no rule matches. Ties go to the first rule listed.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )

    def evaluate_rule(rule: HostRule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(evaluate_rule, longest_first), F.lit(None).cast("array<string>")
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_block_rules(
    labelled: DataFrame,
    *,
    min_support: float = MIN_SUPPORT,
    min_count: int = 5,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules that predict `blocked` from the tokens of `url`, using all rows.

    Each URL is one transaction, with no limit on URL or rule length. A rule must match at least
    `min_count` blocked URLs, making up at least `min_support` of all labelled URLs and
    `min_confidence` of the URLs it matches. Supersets of other rules are dropped. Returns `items`,
    their rarest `token`, `n_blocked`, `support` and `confidence`.

    Unlabelled rows are ignored, and duplicate rows are each counted.
    """
    transactions = labelled.select(
        url_tokens(F.col("url")).alias("tokens"), "blocked"
    ).dropna()
    transactions, n_labelled = materialize_with_count(transactions, "labelled-urls")
    min_blocked = max(1, min_count, math.ceil(min_support * n_labelled))
    token_set_counts = transactions.groupBy("tokens").agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("bad")
    )
    token_set_counts = materialize(token_set_counts, "token-sets")

    rules = _build_inverted_index(
        _mine_minimal_rules(token_set_counts, min_blocked, min_confidence),
        token_set_counts,
    )
    scored_rules = rules.select(
        "items",
        "token",
        F.col("bad").alias("n_blocked"),
        (F.col("bad") / max(1, n_labelled)).alias("support"),
        (F.col("bad") / F.col("n")).alias("confidence"),
    )
    return materialize(scored_rules, "block-rules")


def _mine_minimal_rules(
    token_set_counts: DataFrame, min_blocked: int, min_confidence: float
) -> DataFrame:
    """Return each minimal rule's sorted `items` and its matched (`n`) and blocked (`bad`) counts.

    Uses FP-growth with one table of conditional pattern bases per depth. Enumerating all frequent
    itemsets first would be exponential in the token count of a frequent URL, so an itemset is
    extended only while it can still be part of a minimal rule.
    """
    is_confident = F.col("bad") / F.col("n") >= min_confidence
    bases = token_set_counts.withColumn("stem", F.array().cast("array<string>"))
    checkpoint = IterationState("bases")
    levels: list[DataFrame] = []
    while True:
        exploded = bases.select("stem", F.explode("tokens").alias("token"), "n", "bad")
        candidates = sum_by(exploded, "stem", "token").filter(
            F.col("bad") >= min_blocked
        )
        candidates = candidates.withColumn("items", _extend_prefix())
        if levels:
            candidates = _prune_redundant_itemsets(
                candidates, levels[-1].filter(~is_confident)
            )
        candidates, n_extendable = materialize_with_metric(
            candidates, "combinations", F.count_if(~is_confident)
        )
        levels.append(candidates)
        # An itemset of size k + 1 requires k + 1 extendable subsets of size k.
        if n_extendable <= len(levels):
            return (
                reduce(DataFrame.unionByName, levels)
                .filter(is_confident)
                .select("items", "n", "bad")
            )
        bases, _ = checkpoint.save(
            _build_conditional_bases(bases, candidates.filter(~is_confident)),
            F.count("*"),
        )


def _extend_prefix() -> Column:
    return F.sort_array(F.array_append("stem", F.col("token")))


def _prune_redundant_itemsets(
    candidates: DataFrame, extendable: DataFrame
) -> DataFrame:
    """Keep itemsets whose immediate subsets are all `extendable` and match more allowed URLs.

    A token that excludes no allowed URL cannot raise the confidence of the itemset or any of its
    supersets: if one of those is a rule, it is also a rule without that token.
    """
    n_allowed = F.col("n") - F.col("bad")
    subset = F.explode(F.transform("items", lambda item: F.array_remove("items", item)))
    subset_counts = extendable.select(
        F.col("items").alias("part"), n_allowed.alias("n_allowed")
    )
    with_subsets = candidates.withColumn("part", subset).join(subset_counts, "part")
    narrowed = count_by(
        with_subsets.filter(n_allowed < F.col("n_allowed")),
        *candidates.columns,
        name="n_parts",
    )
    return narrowed.filter(F.col("n_parts") == F.size("items")).drop("n_parts")


def _build_conditional_bases(bases: DataFrame, extendable: DataFrame) -> DataFrame:
    """Return each extendable itemset as a prefix (`stem`) with the `tokens` that can extend it.

    A prefix's tokens are sorted by ascending frequency, and each is extended only by later ones.
    This generates every itemset once and gives frequent tokens short paths that can be merged.
    """
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "token")))["token"]
    extensions = extendable.groupBy("stem").agg(rarest_first.alias("choices"))
    paths = join_dimension(bases, extensions, "stem").select(
        "stem", F.array_intersect("choices", "tokens").alias("path"), "n", "bad"
    )
    projections = paths.select("*", F.posexplode("path").alias("place", "token"))
    suffix = F.slice("path", F.col("place") + 2, F.size("path"))
    projections = projections.select(
        _extend_prefix().alias("stem"), suffix.alias("tokens"), "n", "bad"
    )
    return sum_by(projections.filter(F.size("tokens") > 0), "stem", "tokens")


def _build_inverted_index(rules: DataFrame, token_set_counts: DataFrame) -> DataFrame:
    """Index each rule by its rarest token, so that it joins to few URLs."""
    tokens = token_set_counts.select(F.explode("tokens").alias("token"), "n")
    frequencies = tokens.groupBy("token").agg(F.sum("n").alias("frequency"))
    entries = rules.withColumn("token", F.explode("items")).join(frequencies, "token")
    rarest_token = F.min(F.struct("frequency", "token"))["token"].alias("token")
    return entries.groupBy(*rules.columns).agg(rarest_token)


def _match_rules(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to the rules whose `items` are a subset of its `tokens`."""
    candidates = join_dimension(
        df.withColumn("token", F.explode("tokens")), index, "token"
    )
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)


def judge_urls(
    pages: DataFrame, host_rules: Sequence[HostRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each page by its host rule; without one, block it only if a mined rule matches.

    Returns `page_id`, `host`, `path`, `rule` and `verdict`, plus the highest-confidence
    `mined_rule` applied and its `confidence`. Each distinct token set is matched once. All rows are
    preserved, including duplicates and rows with a null ID. A null or malformed URL has an empty
    host and path and no tokens, so it is allowed.
    """
    unmatched_tokens = F.when(F.isnull("rule"), url_tokens(F.col("url")))
    host_verdicts = (
        with_host_rules(pages, host_rules)
        .withColumn("tokens", unmatched_tokens)
        .drop("url")
    )
    host_verdicts = materialize(host_verdicts, "listed-urls")
    best_items = F.min(F.struct((-F.col("confidence")).alias("doubt"), "items"))[
        "items"
    ]
    mined_matches = _match_rules(
        host_verdicts.select("tokens").distinct(), mined_rules
    ).groupBy("tokens")
    mined_matches = mined_matches.agg(
        F.array_join(best_items, " & ").alias("mined_rule"),
        F.max("confidence").alias("confidence"),
    )
    joined = join_dimension(
        host_verdicts, materialize(mined_matches, "mined-verdicts"), "tokens", "left"
    )
    verdict = F.coalesce(
        "verdict", F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "mined_rule",
        "confidence",
    )
