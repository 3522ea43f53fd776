"""Census queries over a directory of tables. Jobs write to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.census import jobs, tracts
from tallymill.sources.datasets import TRACT_LINES
from tallymill.sources.workspace import new_scratch_path


def load_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census tracts as typed rows."""
    return jobs.load_tracts(
        spark, TRACT_LINES.path(data_dir), new_scratch_path(spark, "tracts")
    )


def top_land_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by land area."""
    return jobs.top_land_area(
        spark, TRACT_LINES.path(data_dir), new_scratch_path(spark, "land-area")
    )


def land_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tract count, population, land area and density by county, state and nation."""
    return tracts.rollup(TRACT_LINES.load(spark, data_dir))


def approx_land_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of tract land area in each state."""
    return tracts.land_quantiles(TRACT_LINES.load(spark, data_dir))


def nearest_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's five nearest tracts and their distances."""
    return jobs.nearest_tracts(
        spark, TRACT_LINES.path(data_dir), new_scratch_path(spark, "neighbors")
    )
