"""Repository queries over a directory of tables. Jobs write to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.repositories import jobs, listing
from tallymill.sources.datasets import REPO_LINES
from tallymill.sources.workspace import new_scratch_path


def load_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every repository record with its typed fields and validation status."""
    scratch_dir = new_scratch_path(spark, "repos")
    output_dirs = f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    return jobs.load_repos(spark, REPO_LINES.path(data_dir), *output_dirs)


def language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository count and most-starred repository for each language."""
    return jobs.language_summary(
        spark, REPO_LINES.path(data_dir), new_scratch_path(spark, "languages")
    )


def top_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-starred repositories for each language."""
    return listing.get_top_repos_per_language(
        listing.parse_repos(REPO_LINES.load(spark, data_dir))
    )


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared owners and the Jaccard similarity for each language pair."""
    return listing.count_shared_owners(
        listing.parse_repos(REPO_LINES.load(spark, data_dir))
    )


def star_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's actual stars and the `stars + 1` predicted from its activity."""
    model_file = f"{new_scratch_path(spark, 'star-model')}/model.json"
    return jobs.fit_star_model(spark, REPO_LINES.path(data_dir), model_file)
