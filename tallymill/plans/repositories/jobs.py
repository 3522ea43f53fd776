"""Entry points for comma-separated repository listings."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import SPACE_DELIMITED
from tallymill.operators.ranking import ranking_order
from tallymill.plans.repositories import listing, stars
from tallymill.sources.datasets import REPO_LINES
from tallymill.sources.files import read_json, validate_output_paths, write_json
from tallymill.sources.sinks import write_lines, write_quarantine, write_table
from tallymill.sources.workspace import materialize


def load_repos(
    spark: SparkSession,
    repos_path: str,
    table_dir: str,
    quarantine_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write valid repository records to a table and quarantine malformed lines.

    The input is read once. With `strict`, any malformed line fails the job before either output
    is written.
    """
    validate_output_paths(spark, table_dir, quarantine_dir)
    repos = listing.parse_repos(REPO_LINES.read(spark, repos_path))
    is_valid = F.col("status") == "ok"
    repos = materialize(
        repos.withColumn("line", F.when(~is_valid, F.col("line"))), "repos"
    )
    if strict and (invalid_row := repos.filter(~is_valid).first()):
        raise ValueError(
            f"malformed repository line ({invalid_row.status}): {invalid_row.line!r}"
        )
    write_table(repos.filter(is_valid).drop("status", "line"), table_dir)
    write_quarantine(repos, quarantine_dir)
    return repos.drop("line")


def language_summary(
    spark: SparkSession, repos_path: str, output_dir: str
) -> DataFrame:
    """Write each language and its top repository as `language n repo stars`, ranked by count."""
    validate_output_paths(spark, output_dir)
    repos = listing.parse_repos(REPO_LINES.read(spark, repos_path))
    summary = materialize(listing.summarize_languages(repos), "languages")
    write_lines(
        summary.orderBy(ranking_order("n_repos", "language")),
        output_dir,
        SPACE_DELIMITED,
    )
    return summary


def fit_star_model(spark: SparkSession, repos_path: str, model_file: str) -> DataFrame:
    """Fit a model that predicts stars from repository activity and save it as JSON."""
    validate_output_paths(spark, model_file)
    repos = stars.parse_activity(REPO_LINES.read(spark, repos_path))
    model = stars.fit(repos)
    write_json(spark, model_file, asdict(model))
    return stars.predict(repos, model)


def predict_stars(
    spark: SparkSession, model_file: str, repos_path: str, output_dir: str
) -> DataFrame:
    """Predict `stars + 1` for each repository with a saved model and write the results."""
    validate_output_paths(spark, output_dir)
    model = stars.StarModel(**read_json(spark, model_file))
    repos = stars.parse_activity(REPO_LINES.read(spark, repos_path))
    return write_table(stars.predict(repos, model), output_dir)
