"""DuckDB SQL reference queries for the exact census results."""

from tallymill.plans.sql_fragments import try_cast_integer


def _parse_float_sql(expr: str, data_type: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({expr} AS {data_type})"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_FIELDS_SUBQUERY = "(SELECT line, string_split(line, chr(9)) AS f FROM tract_lines)"

LOAD_TRACTS = f"""
SELECT nullif(f[1], '') AS usps, nullif(f[2], '') AS geoid,
    {_parse_float_sql("f[3]", "DOUBLE")} AS pop10, {try_cast_integer("f[4]", "INTEGER")} AS hu10,
    {try_cast_integer("f[5]")} AS aland, {_parse_float_sql("f[6]", "DOUBLE")} AS awater,
    {_parse_float_sql("f[7]", "DOUBLE")} AS aland_sqmi, {_parse_float_sql("f[8]", "FLOAT")} AS awater_sqmi,
    {_parse_float_sql("f[9]", "FLOAT")} AS intptlat, {_parse_float_sql("f[10]", "FLOAT")} AS intptlong
FROM {_FIELDS_SUBQUERY} WHERE line <> '' AND f[1] <> 'USPS'"""

TOP_LAND_AREA = f"""
SELECT (row_number() OVER (ORDER BY total_aland DESC NULLS LAST, usps NULLS FIRST))::INTEGER place,
    usps, total_aland
FROM (SELECT nullif(f[1], '') AS usps, sum({try_cast_integer("f[5]")})::BIGINT AS total_aland
    FROM {_FIELDS_SUBQUERY} GROUP BY usps)
QUALIFY place <= 10"""

LAND_AREA_ROLLUP = f"""
SELECT ['county', 'state', '', 'nation'][grouping(usps, county) + 1] AS area_kind, usps, county,
    count(*) AS n_tracts, sum(people)::BIGINT AS population, sum(land)::BIGINT AS total_aland,
    1e6 * population / nullif(total_aland, 0) AS people_per_km2
FROM (SELECT f[1] AS usps, f[2][:5] AS county, {try_cast_integer("f[3]")} AS people, {try_cast_integer("f[5]")} land
    FROM {_FIELDS_SUBQUERY} WHERE f[1] <> '' AND regexp_full_match(f[2], '[0-9]{{11}}'))
GROUP BY ROLLUP (usps, county) HAVING n_tracts > 0"""

NEAREST_TRACTS = f"""
WITH points AS (
    SELECT DISTINCT ON (geoid) f[2] AS geoid, TRY_CAST(f[9] AS DOUBLE) AS lat,
        TRY_CAST(f[10] AS DOUBLE) AS lon
    FROM {_FIELDS_SUBQUERY}
    WHERE regexp_full_match(f[2], '[0-9]{{11}}') AND abs(lat) <= 90 AND abs(lon) <= 180
        AND regexp_full_match(f[9] || ';' || f[10] || ';', '( *[+-]?[0-9]+([.][0-9]+)? *;){{2}}')
    ORDER BY geoid, lat, lon),
pairs AS (
    SELECT a.geoid, b.geoid AS neighbor_geoid,
        2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat))
            * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_m
    FROM points a JOIN points b ON a.geoid <> b.geoid)
SELECT geoid,
    (row_number() OVER (PARTITION BY geoid ORDER BY round(distance_m), neighbor_geoid))::INT place,
    neighbor_geoid, distance_m
FROM pairs QUALIFY place <= 5"""
