import math
import random
from bisect import bisect_left, bisect_right

import pytest

from tallymill.plans.census import jobs, sql, tracts
from tallymill.sources.datasets import TRACT_LINES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_dataframe,
    read_text,
    write_parquet,
    write_text,
)


def make_tract_line(state, land_area):
    return f"{state}\t01001000001\t1\t1\t{land_area}"


def test_top_land_area_treats_header_as_state_with_null_area(spark, tmp_path):
    areas = [
        ("USPS", "ALAND"),
        ("AA", 3_000_000_000),
        ("AA", 5),
        ("CC", 7),
        ("BB", 7),
        ("BB", "x"),
    ]
    path = write_text(tmp_path / "in", [make_tract_line(*area) for area in areas])
    jobs.top_land_area(spark, path, f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == ["AA\t3000000005", "BB\t7", "CC\t7", "USPS\t"]
    jobs.top_land_area(spark, path, f"{tmp_path}/states", skip_header=True)
    assert read_text(tmp_path / "states") == read_text(tmp_path / "out")[:-1]


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    lines = [
        "USPS\tGEOID",
        "",
        '"aa"\t007\t1e2\t3000000000\t +5 \tN/A\t\t0.5\t-1\t1,234\textra',
    ]
    jobs.load_tracts(spark, write_text(tmp_path / "in", lines), f"{tmp_path}/table")
    expected = [('"aa"', "007", 100.0, None, 5, None, None, 0.5, -1.0, None)]
    assert_rows(spark.read.parquet(f"{tmp_path}/table"), expected)


def test_strict_load_accepts_headers_and_empty_fields_but_rejects_malformed_fields(
    spark, tmp_path
):
    path = write_text(
        tmp_path / "good", [make_tract_line("USPS", "ALAND"), make_tract_line("AA", "")]
    )
    assert jobs.load_tracts(spark, path, f"{tmp_path}/table", strict=True).count() == 1
    path = write_text(tmp_path / "bad", [make_tract_line("AA", "1,234")])
    with pytest.raises(Exception, match="not a valid bigint: 1,234"):
        jobs.load_tracts(spark, path, f"{tmp_path}/other", strict=True)


def test_state_quantiles_are_observed_areas_within_half_percent_rank_error(spark):
    rng = random.Random(0)
    areas = {
        "many": sorted(int(rng.lognormvariate(15, 2)) for _ in range(60_000)),
        "huge": [2**63 - 3, 2**63 - 2, 2**63 - 1],
        "one": [-4],
    }
    lines = [make_tract_line(state, area) for state in areas for area in areas[state]]
    lines += [make_tract_line("", 1), make_tract_line("unmeasured", "N/A")]
    rows = tracts.land_quantiles(make_dataframe(spark, lines, "line string")).collect()
    assert {row.usps: row.n_tracts for row in rows} == {
        state: len(areas[state]) for state in areas
    }
    for row in rows:
        sorted_areas = areas[row.usps]
        for name, rank in tracts.QUANTILES.items():
            assert row[name] in sorted_areas
            assert bisect_right(sorted_areas, row[name]) >= math.floor(
                (rank - 0.005) * len(sorted_areas)
            )
            assert bisect_left(sorted_areas, row[name]) <= math.ceil(
                (rank + 0.005) * len(sorted_areas)
            )


def test_nearest_tracts_handles_dense_clusters_poles_and_antimeridian(
    spark, tmp_path, salting
):
    rng = random.Random(0)
    points = [
        (40 + rng.gauss(0, stddev), rng.gauss(0, stddev))
        for stddev in [1e-5, 1e-3, 5] * 60
    ]
    points += [(10, 20)] * 90 + [
        (90, 0),
        (89.9, 170),
        (-90, 7),
        (0, 179.99),
        (0, -179.99),
    ]
    points = [
        (f"{lat:+.7f}", f" {lon:.7f} ") for lat, lon in rng.sample(points, len(points))
    ]
    records = [
        *enumerate(points),
        (0, ("90", "180")),
        (997, ("90.1", "0")),
        (998, ("1e1", "0")),
    ]
    lines = [
        f"AA\t{geoid:011}{chr(9) * 7}{lat}\t{lon}" for geoid, (lat, lon) in records * 2
    ]
    path = write_parquet(TRACT_LINES.path(tmp_path), lines, TRACT_LINES.schema)
    nearest_df = jobs.nearest_tracts(spark, path, f"{tmp_path}/out")
    assert nearest_df.count() == 5 * len(points)
    assert_matches_sql(nearest_df, tmp_path, sql.NEAREST_TRACTS)


def test_two_tracts_90_degrees_apart_are_mutual_nearest_neighbours(spark, tmp_path):
    geoid_a, geoid_b = "0" * 11, "1" * 11
    path = write_text(
        tmp_path / "in",
        [f"\t{geoid_a}{chr(9) * 7}0\t-0", f"\t{geoid_b}{chr(9) * 7}0\t90"],
    )
    distance_m = 6_371_000 * math.pi / 2
    expected = [(geoid_a, 1, geoid_b, distance_m), (geoid_b, 1, geoid_a, distance_m)]
    assert_rows(jobs.nearest_tracts(spark, path, f"{tmp_path}/out"), expected)
