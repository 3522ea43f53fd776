"""Job entry points for tab-separated census tract files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.globe import find_nearest_points
from tallymill.operators.ranking import top_k
from tallymill.plans.census import tracts
from tallymill.sources.datasets import TRACT_LINES
from tallymill.sources.files import validate_output_paths
from tallymill.sources.sinks import write_ranking, write_table
from tallymill.sources.workspace import materialize


def load_tracts(
    spark: SparkSession, tracts_path: str, table_dir: str, *, strict: bool = False
) -> DataFrame:
    """Load census tracts into a typed table with ten columns.

    Malformed fields become null, or fail the job if `strict` is set.
    """
    validate_output_paths(spark, table_dir)
    return write_table(
        tracts.parse_tracts(TRACT_LINES.read(spark, tracts_path), strict), table_dir
    )


def top_land_area(
    spark: SparkSession,
    tracts_path: str,
    output_dir: str,
    *,
    k: int = 10,
    skip_header: bool = False,
) -> DataFrame:
    """Write the top `k` states by land area as `usps TAB total` lines, in rank order."""
    validate_output_paths(spark, output_dir)
    states = tracts.land_per_state(TRACT_LINES.read(spark, tracts_path), skip_header)
    ranking = materialize(top_k(states, k, "total_aland", "usps"), "top-land-area")
    write_ranking(ranking, output_dir)
    return ranking


def nearest_tracts(
    spark: SparkSession, tracts_path: str, table_dir: str, *, k: int = 5
) -> DataFrame:
    """Write a table of each tract's `k` nearest tracts and their great-circle distances."""
    validate_output_paths(spark, table_dir)
    points = tracts.get_tract_locations(TRACT_LINES.read(spark, tracts_path)).toDF(
        "name", "lat", "lon"
    )
    nearest = find_nearest_points(materialize(points, "tract-points"), k)
    return write_table(
        nearest.toDF("geoid", "place", "neighbor_geoid", "distance_m"), table_dir
    )
