"""Shared logistic regression helpers for binary classification."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_prior_examples(examples: DataFrame, label_col: str) -> DataFrame:
    """Add one example of each class, with null in all other columns.

    These rows keep the coefficients finite when the training data has only one class or is empty.
    """
    priors = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias(label_col)
    )
    return examples.unionByName(priors, allowMissingColumns=True)


def fit_and_save(
    estimator: LogisticRegression, examples: DataFrame, label_col: str, path: str
) -> LogisticRegressionModel:
    """Fit a model on `features` and a boolean label, save it, and return the reloaded model.

    A freshly fitted model references its session, which cannot always be serialized to executors.
    """
    estimator.fit(examples.withColumn("label", F.col(label_col).cast("double"))).save(
        path
    )
    return LogisticRegressionModel.load(path)


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Replace the `features` column with the predicted probability of the positive class."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    scored = model.transform(df, {model.predictionCol: "", model.rawPredictionCol: ""})
    return scored.select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def prediction_error(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the row count and the Brier scores of the model and the best constant baseline."""
    actual = F.col(label_col).cast("double")
    metrics = scored.agg(
        F.count("*").alias("n_rows"),
        F.avg((F.col(probability_col) - actual) ** 2).alias("mean_squared_error"),
        F.var_pop(actual).alias("constant_guess_error"),
    )
    return metrics.first().asDict()
