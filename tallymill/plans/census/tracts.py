"""Parse and aggregate census tracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import lane
from tallymill.sources.lines import field, parse_delimited, split_fields

# The schema of a tab-separated census gazetteer tract file, and the first field of its header.
TRACT_FIELDS = {
    "usps": "string",
    "geoid": "string",
    "pop10": "double",
    "hu10": "int",
    "aland": "bigint",
    "awater": "double",
    "aland_sqmi": "double",
    "awater_sqmi": "float",
    "intptlat": "float",
    "intptlong": "float",
}
HEADER_USPS = "USPS"

GEOID_PATTERN = r"\A[0-9]{11}\z"
COUNTY_DIGITS = 5
SQUARE_METRES_PER_KM2 = 1e6

# A KLL sketch of this size has a rank error well under 0.1% and preserves full 64-bit precision.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def parse_tracts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines into typed tract records, skipping empty lines and headers.

    A malformed field becomes null without affecting other fields, or fails the job if `strict`.
    """
    non_empty_lines = lines.filter(F.col("line") != "")
    return parse_delimited(
        non_empty_lines, TRACT_FIELDS, header=HEADER_USPS, strict=strict
    )


def land_per_state(lines: DataFrame, skip_header: bool = False) -> DataFrame:
    """Return `total_aland` per `usps`. Unless skipped, a header is a state with a null total."""
    tracts = parse_delimited(
        lines, TRACT_FIELDS, header=HEADER_USPS if skip_header else None
    )
    return tracts.groupBy("usps").agg(F.sum("aland").alias("total_aland"))


def land_quantiles(lines: DataFrame) -> DataFrame:
    """Return the count and approximate `QUANTILES` of non-null tract land areas in each state."""
    tracts = parse_delimited(lines, TRACT_FIELDS).dropna(subset=["usps", "aland"])
    partial_sketches = tracts.groupBy("usps", lane()).agg(
        F.count("*").alias("n_tracts"),
        F.kll_sketch_agg_bigint("aland", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    states = partial_sketches.groupBy("usps").agg(
        F.sum("n_tracts").alias("n_tracts"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return states.select("usps", "n_tracts", *quantiles)


def rollup(lines: DataFrame) -> DataFrame:
    """Roll up tract count, population, land area and density by county, state and nation."""
    tracts = parse_delimited(lines, TRACT_FIELDS | {"pop10": "bigint"})
    counties = (
        tracts.filter(F.isnotnull("usps") & F.col("geoid").rlike(GEOID_PATTERN))
        .groupBy("usps", F.substring("geoid", 1, COUNTY_DIGITS).alias("county"))
        .agg(
            F.count("*").alias("n_tracts"),
            F.sum("pop10").alias("population"),
            F.sum("aland").alias("total_aland"),
        )
    )
    measures = ["n_tracts", "population", "total_aland"]
    areas = counties.rollup("usps", "county").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    area_kind = (
        F.when(F.isnull("usps"), "nation")
        .when(F.isnull("county"), "state")
        .otherwise("county")
    )
    density = F.try_divide(SQUARE_METRES_PER_KM2 * F.col("population"), "total_aland")
    return areas.filter(F.col("n_tracts") > 0).select(
        area_kind.alias("area_kind"),
        "usps",
        "county",
        *measures,
        density.alias("people_per_km2")
    )


def get_tract_locations(lines: DataFrame) -> DataFrame:
    """Return valid locations, deduplicated per well-formed `geoid` by lowest `lat`, then `lon`."""

    def parse_coordinate(name: str, max_degrees: int) -> Column:
        text = field(list(TRACT_FIELDS).index(name))
        number = F.when(
            text.rlike(r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double")
        )
        # Adding zero normalizes -0.0 to 0.0.
        return F.when(F.abs(number) <= max_degrees, number + 0.0)

    fields = split_fields(lines, "\t", len(TRACT_FIELDS)).filter(
        field(1).rlike(GEOID_PATTERN)
    )
    points = fields.select(
        field(1), parse_coordinate("intptlat", 90), parse_coordinate("intptlong", 180)
    )
    tracts = points.toDF("geoid", "lat", "lon").dropna().groupBy("geoid")
    return tracts.agg(F.min(F.struct("lat", "lon")).alias("point")).select(
        "geoid", "point.*"
    )
