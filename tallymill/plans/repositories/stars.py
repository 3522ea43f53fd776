"""Log-log least-squares regression of repository stars on activity metrics."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import parse_count
from tallymill.plans.repositories.listing import (
    ACTIVITY_FIELD_INDEXES,
    N_FIELDS,
    REPO,
    STARS,
)
from tallymill.sources.lines import field, split_fields

# Standard deviations and eigenvalues below this threshold are treated as floating-point noise.
SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class StarModel:
    """Coefficients of `ln(1 + stars) = intercept + sum(slope * ln(1 + count))`.

    Both fields are None if the regression has no unique solution.
    """

    intercept: float | None = None
    slopes: dict[str, float] | None = None


def parse_activity(lines: DataFrame) -> DataFrame:
    """Parse `repo`, `stars` and activity counts, dropping rows with any invalid activity count."""
    field_indexes = {"stars": STARS, **ACTIVITY_FIELD_INDEXES}
    count_cols = [
        parse_count(field(index)).alias(name) for name, index in field_indexes.items()
    ]
    repos = split_fields(lines, ",", N_FIELDS).select(
        field(REPO).alias("repo"), *count_cols
    )
    return repos.dropna(subset=list(ACTIVITY_FIELD_INDEXES))


def fit(repos: DataFrame) -> StarModel:
    """Fit the model on rows with non-null stars, using one aggregation of means and covariances."""
    col_names = [*ACTIVITY_FIELD_INDEXES, "stars"]
    log_counts = repos.dropna(subset="stars").select(
        *(F.log1p(name).alias(name) for name in col_names)
    )
    row_idx, col_idx = np.triu_indices(len(col_names))
    n_repos, means, upper_triangle = log_counts.agg(
        F.count("*"),
        F.array(*map(F.avg, col_names)),
        F.array(
            *(F.covar_pop(col_names[i], col_names[j]) for i, j in zip(row_idx, col_idx))
        ),
    ).first()
    if n_repos < len(col_names):
        return StarModel()
    covariance = np.empty((len(col_names), len(col_names)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = upper_triangle
    feature_cov = covariance[:-1, :-1]
    feature_target_cov = covariance[:-1, -1]
    if not _is_full_rank(feature_cov):
        return StarModel()
    slopes = np.linalg.solve(feature_cov, feature_target_cov)
    return StarModel(
        float(means[-1] - slopes @ means[:-1]),
        dict(zip(ACTIVITY_FIELD_INDEXES, slopes.tolist())),
    )


def _is_full_rank(covariance: np.ndarray) -> bool:
    stddev = np.sqrt(np.abs(np.diag(covariance)))
    if stddev.min() < SINGULARITY_TOLERANCE:
        return False
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddev, stddev)).min()
        >= SINGULARITY_TOLERANCE
    )


def predict(repos: DataFrame, model: StarModel) -> DataFrame:
    """Return `repo`, `stars` and the prediction `expected_plus_one` (null if the fit failed)."""
    log_prediction = F.lit(model.intercept).cast("double")
    for name, slope in (model.slopes or {}).items():
        log_prediction += slope * F.log1p(name)
    return repos.select(
        "repo", "stars", F.exp(log_prediction).alias("expected_plus_one")
    )
