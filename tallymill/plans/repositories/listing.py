"""Parse and aggregate comma-separated repository listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import arg_max, count_by, sum_by
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.lines import field, split_fields
from tallymill.sources.workspace import materialize

# Zero-based field indexes and the expected number of fields per line.
REPO, LANGUAGE, STARS = 0, 1, 12
ACTIVITY_FIELD_INDEXES = {"contributors": 2, "commits": 3, "issues": 4, "size_kb": 5}
N_FIELDS = 13


def parse_repos(lines: DataFrame) -> DataFrame:
    """Parse each `line`, adding `repo`, `language`, `stars` and a validation `status`.

    The status is `ok`, `short` (too few fields) or `bad_stars`.
    """
    stars = field(STARS, "bigint")
    is_short = F.size("fields") < N_FIELDS
    status = F.when(is_short, "short").when(stars.isNull(), "bad_stars").otherwise("ok")
    return split_fields(lines, ",", N_FIELDS).select(
        field(REPO).alias("repo"),
        field(LANGUAGE).alias("language"),
        stars.alias("stars"),
        status.alias("status"),
        "line",
    )


def summarize_languages(repos: DataFrame) -> DataFrame:
    """Return each language's record count and most-starred repository, breaking ties by name."""
    return repos.groupBy("language").agg(
        F.count("*").alias("n_repos"),
        arg_max(F.col("repo"), F.col("stars")).alias("top_repo"),
        F.max("stars").alias("max_stars"),
    )


def get_top_repos_per_language(repos: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most-starred repositories per language, deduplicated by maximum stars."""
    valid_repos = repos.filter(
        (F.col("repo") != "") & (F.col("language") != "") & F.isnotnull("stars")
    )
    deduplicated = valid_repos.groupBy("language", "repo").agg(
        F.max("stars").alias("stars")
    )
    return top_k_per_group(deduplicated, ["language"], k, "stars", "repo")


def count_shared_owners(repos: DataFrame) -> DataFrame:
    """Return the number of shared owners and the Jaccard similarity for each language pair.

    Owners are pre-aggregated by their set of languages, so pairs are generated once per distinct
    set rather than per repository or owner. Every co-occurring pair is included in the result.
    """
    owner = F.substring_index("repo", "/", 1).alias("owner")
    valid_repos = repos.filter((F.instr("repo", "/") > 1) & (F.col("language") != ""))
    by_owner = valid_repos.groupBy(owner).agg(
        F.sort_array(F.collect_set("language")).alias("languages")
    )
    language_sets = materialize(
        count_by(by_owner, "languages", name="n_owners"), "portfolios"
    )

    exploded = language_sets.select(
        "*", F.posexplode("languages").alias("index", "language_a")
    )
    language_b = F.explode(
        F.slice("languages", F.col("index") + 2, F.size("languages"))
    )
    pair_cols = ["language_a", "language_b"]
    pairs = sum_by(
        exploded.select("language_a", language_b.alias("language_b"), "n_owners"),
        *pair_cols,
    )
    totals = sum_by(exploded.select("language_a", "n_owners"), "language_a")
    for join_key in pair_cols:
        pairs = pairs.join(totals.toDF(join_key, f"n_{join_key}"), join_key)
    union_size = F.col("n_language_a") + F.col("n_language_b") - F.col("n_owners")
    return pairs.select(
        *pair_cols, "n_owners", (F.col("n_owners") / union_size).alias("jaccard")
    )
