"""DuckDB SQL for the non-iterative graph queries."""

from tallymill.plans.sql_fragments import TRIANGLE_CTES

_GRAPH_CTES = rf"""
WITH listed AS (
    SELECT tokens[1] AS src, tokens[2] AS dst
    FROM (SELECT regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS tokens FROM citation_lines)
    WHERE len(tokens) >= 2),
entries AS (SELECT src, dst FROM listed UNION ALL SELECT dst, src FROM listed),
citations AS (SELECT DISTINCT src, dst FROM listed WHERE src <> dst),
edges AS (SELECT DISTINCT least(src, dst) AS v1, greatest(src, dst) AS v2 FROM citations),
{TRIANGLE_CTES}"""

LOAD_EDGES = f"""{_GRAPH_CTES}
SELECT least(src, dst) AS v1, greatest(src, dst) AS v2, count(*) FILTER (src <= dst) AS n_forward,
    count(*) FILTER (src > dst) AS n_backward
FROM listed GROUP BY ALL"""

ADJACENCY_LISTS = f"""{_GRAPH_CTES}
SELECT src AS vertex, list(dst ORDER BY dst) AS neighbors, count(*) AS n_entries
FROM entries GROUP BY src"""

ADJACENCY_PAGES = f"""{_GRAPH_CTES}
SELECT src AS vertex, page, list(dst ORDER BY dst) AS neighbors
FROM (SELECT *, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 1000 page FROM entries)
GROUP BY src, page"""

DEGREE_DISTRIBUTION = f"""{_GRAPH_CTES}
SELECT kind, degree, count(*) AS n_vertices
FROM (SELECT 'any' AS kind, degree FROM degrees
    UNION ALL SELECT 'in', (SELECT count(*) FROM citations WHERE dst = vertex) FROM degrees
    UNION ALL SELECT 'out', (SELECT count(*) FROM citations WHERE src = vertex) FROM degrees)
GROUP BY ALL"""

TRIANGLES = f"{_GRAPH_CTES} SELECT * FROM triangles"

TRIANGLES_WITH_LOOPS = f"""{TRIANGLES}
UNION SELECT least(src, dst), src, greatest(src, dst) FROM entries
WHERE src IN (SELECT src FROM listed WHERE src = dst)"""

TRIANGLE_COUNT = f"{_GRAPH_CTES} SELECT count(*) AS n_triangles FROM triangles"

VERTEX_CLUSTERING = f"""{_GRAPH_CTES}
SELECT vertex, degree, degree * (degree - 1) // 2 AS n_wedges,
    coalesce(n_triangles, 0) AS n_triangles, coalesce(n_triangles / n_wedges, 0) AS clustering
FROM degrees LEFT JOIN corners USING (vertex)"""

COMMON_NEIGHBORS = f"""{_GRAPH_CTES},
shared AS (
    SELECT a.dst AS v1, b.dst AS v2, count(*) AS n_common
    FROM arcs a JOIN arcs b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL HAVING n_common >= 3)
SELECT v1, v2, n_common, n_common / (a.degree + b.degree - n_common) AS jaccard
FROM shared ANTI JOIN edges USING (v1, v2)
JOIN degrees a ON a.vertex = v1 JOIN degrees b ON b.vertex = v2"""
