"""Job entry points for edge list files with two whitespace-separated vertex IDs per line."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.fields import LineFormat
from tallymill.operators.logistic import prediction_error
from tallymill.plans.graph import clustering, links, structure
from tallymill.sources.datasets import read_edges
from tallymill.sources.files import validate_output_paths, write_json
from tallymill.sources.sinks import write_lines, write_table
from tallymill.sources.workspace import materialize

TRIANGLE_LINE_STYLE = LineFormat(",", "t3=(", ")")


def load_edges(spark: SparkSession, edges_path: str, table_dir: str) -> DataFrame:
    """Write the distinct undirected edges, with occurrence counts for each direction."""
    validate_output_paths(spark, table_dir)
    return write_table(structure.edge_table(read_edges(spark, edges_path)), table_dir)


def triangles(
    spark: SparkSession, edges_path: str, output_dir: str, *, loops: bool = False
) -> DataFrame:
    """Write every triangle of the undirected graph once, as a `t3=(v1,v2,v3)` line.

    Set `loops` to include degenerate triangles formed by self-loops.
    """
    validate_output_paths(spark, output_dir)
    all_triangles = materialize(
        clustering.list_all_triangles(read_edges(spark, edges_path), loops), "triangles"
    )
    write_lines(all_triangles, output_dir, TRIANGLE_LINE_STYLE)
    return all_triangles


def triangle_count(
    spark: SparkSession, edges_path: str, output_dir: str, *, loops: bool = False
) -> DataFrame:
    """Write the triangle count of the undirected graph as a single integer.

    Set `loops` to include degenerate triangles formed by self-loops.
    """
    validate_output_paths(spark, output_dir)
    total = clustering.count_all_triangles(read_edges(spark, edges_path), loops)
    total = materialize(total, "triangle-count")
    write_lines(total, output_dir)
    return total


def fit_link_model(
    spark: SparkSession, edges_path: str, model_dir: str, *, k: int = 5
) -> DataFrame:
    """Fit a link prediction model on nearby vertex pairs and save it with its test error.

    Return the `k` most likely missing links for each vertex.
    """
    validate_output_paths(spark, model_dir)
    graph = clustering.build_simple_graph(read_edges(spark, edges_path))
    vertices = links.measured_vertices(graph, k)
    pairs = materialize(links.labeled_pairs(graph, vertices), "labeled-pairs")
    predictions = links.score(
        pairs, links.fit(pairs.filter(~pairs.is_test), f"{model_dir}/model")
    )
    test_error = prediction_error(
        predictions.filter(predictions.is_test), "linked", "p_link"
    )
    write_json(spark, f"{model_dir}/test_error.json", test_error)
    return links.suggestions(predictions, vertices, k)


def suggest_links(
    spark: SparkSession, model_dir: str, edges_path: str, output_dir: str, *, k: int = 5
) -> DataFrame:
    """Load a saved model and write the `k` most likely missing links for each vertex."""
    validate_output_paths(spark, output_dir)
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    graph = clustering.build_simple_graph(read_edges(spark, edges_path))
    vertices = links.measured_vertices(graph, k)
    predictions = links.score(links.labeled_pairs(graph, vertices), model)
    return write_table(links.suggestions(predictions, vertices, k), output_dir)
