"""DuckDB SQL for the repository queries with exact results."""

from tallymill.plans.sql_fragments import try_cast_integer

LOAD_REPOS = f"""
SELECT f[1] AS repo, f[2] AS language, {try_cast_integer("f[13]")} AS stars,
    CASE WHEN len(f) < 13 THEN 'short' WHEN stars IS NULL THEN 'bad_stars' ELSE 'ok' END AS status
FROM (SELECT string_split(line, ',') AS f FROM repo_lines)"""

LANGUAGE_SUMMARY = f"""
SELECT language, count(*) AS n_repos, first(repo ORDER BY stars DESC NULLS LAST, repo) AS top_repo,
    max(stars) AS max_stars
FROM ({LOAD_REPOS}) GROUP BY language"""

TOP_REPOS_PER_LANGUAGE = f"""
SELECT language,
    (row_number() OVER (PARTITION BY language ORDER BY stars DESC, repo))::INTEGER AS place,
    repo, stars
FROM (SELECT language, repo, max(stars) AS stars FROM ({LOAD_REPOS})
    WHERE repo <> '' AND language <> '' AND stars IS NOT NULL GROUP BY language, repo)
QUALIFY place <= 5"""

LANGUAGE_PAIRS = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY language) AS n
    FROM (SELECT DISTINCT regexp_extract(repo, '^([^/]*)/', 1) AS owner, language
        FROM ({LOAD_REPOS}) WHERE owner <> '' AND language <> ''))
SELECT a.language AS language_a, b.language AS language_b, count(*) AS n_owners,
    n_owners / (a.n + b.n - n_owners) AS jaccard
FROM uses a JOIN uses b ON a.owner = b.owner AND a.language < b.language
GROUP BY language_a, language_b, a.n, b.n"""
