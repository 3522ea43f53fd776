"""Predict the probability that the firewall blocks a connection.

The model is a logistic regression on hashed categorical features, so its size does not grow with
the number of hosts.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import host_by_protocol, extract_port
from tallymill.operators.aggregates import count_by
from tallymill.operators.logistic import (
    fit_and_save,
    add_prior_examples,
    with_probability,
)
from tallymill.plans.firewall.decisions import with_outcome
from tallymill.sources.workspace import materialize_with_metric

CATEGORICAL_COLUMNS = ["protocol", "dst_port", "src_host", "src_network"]
N_FEATURES = 2**16

# Connections whose ids end in these digits are held out of training.
TEST_ID_SUFFIXES = ["0", "5"]


def with_folds(trace: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add the `blocked` label and a `fold` column (`train`, `test` or `undecided`)."""
    fold = (
        F.when(F.isnull("blocked"), "undecided")
        .when(F.substring("conn_id", -1, 1).isin(TEST_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    connections = trace.select("conn_id", "src", "dst", "protocol")
    return with_outcome(connections, decisions).drop("allowed").withColumn("fold", fold)


def _with_categorical_columns(connections: DataFrame) -> DataFrame:
    host = host_by_protocol(F.col("src"), F.col("protocol"))
    network = F.substring_index(host, ".", 3)
    return connections.withColumns(
        {
            "dst_port": extract_port(F.col("dst")),
            "src_host": host,
            "src_network": network,
        }
    )


def _with_features(df: DataFrame, n_features: int) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=n_features, inputCols=CATEGORICAL_COLUMNS, outputCol="features"
    )
    return hasher.transform(df)


def fit(
    train_df: DataFrame, path: str, n_features: int = N_FEATURES
) -> LogisticRegressionModel:
    """Fit and save the model. Rows with identical features and label form one weighted example."""
    examples = count_by(
        add_prior_examples(_with_categorical_columns(train_df), "blocked"),
        *CATEGORICAL_COLUMNS,
        "blocked"
    )
    examples, total_weight = materialize_with_metric(
        examples, "block-examples", F.sum("n")
    )
    estimator = LogisticRegression(
        weightCol="n",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return fit_and_save(
        estimator, _with_features(examples, n_features), "blocked", path
    )


def score(connections: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `p_blocked`, the predicted probability that each connection is blocked."""
    features_df = _with_features(
        _with_categorical_columns(connections), model.numFeatures
    )
    return with_probability(
        features_df.select(*connections.columns, "features"), model, "p_blocked"
    )
