"""DuckDB expressions and subqueries shared by the `sql` modules."""


def try_cast_integer(text: str, data_type: str = "BIGINT") -> str:
    """Return SQL that casts text to an integer, yielding null for invalid input."""
    pattern = " *[+-]?[0-9]+ *"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS {data_type}), NULL)"


def strip_trailing_colon(address: str) -> str:
    """Return SQL that strips one trailing colon from an address."""
    return f"regexp_replace({address}, ':$', '')"


def by_last_dot(address: str) -> str:
    """Return SQL that extracts the host before the last dot, yielding null if there is no dot."""
    return f"if(contains({address}, '.'), regexp_replace({address}, '[.][^.]*$', ''), NULL)"


def by_protocol(address: str) -> str:
    """Return SQL that extracts the host, stripping the port only for TCP and UDP rows."""
    stripped = strip_trailing_colon(address)
    return f"""CASE WHEN protocol IN ('tcp', 'UDP,') THEN {by_last_dot(stripped)}
        WHEN protocol IS NOT NULL THEN {stripped} END"""


def by_suffix(address: str) -> str:
    """Return SQL that extracts the host by removing colons and any numeric `.N` suffix."""
    return f"regexp_replace(replace({address}, ':', ''), '[.][0-9]+$', '')"


def word_pairs(lines: str) -> str:
    """Return a subquery that explodes `lines` into one row per bigram (`word1`, `word2`)."""
    return f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (line, words), unnest(words) AS word1, unnest(words[2:]) AS word2
        FROM (SELECT *, regexp_extract_all(lower(line), '[a-z0-9]+') AS words FROM {lines}))
    WHERE word2 IS NOT NULL)"""


def byte_values(binary_expr: str) -> str:
    """Return SQL that converts a binary value to a list of signed bytes."""
    return f"""list_transform(regexp_extract_all(hex({binary_expr}), '..'),
        lambda digits: (CAST('0x' || digits AS INTEGER) + 128) % 256 - 128)"""


VALID_TIME = """coalesce(regexp_full_match(
    time_text, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{6}'), false)"""
MICROS = "epoch_us(TRY_CAST('1970-01-01 ' || time_text AS TIMESTAMP))"
DST_PORT = strip_trailing_colon("regexp_extract(dst, '[^.]*$')")


def tcp_rows(trace: str, timed: bool = False) -> str:
    """Return a subquery of TCP packets with both hosts. `timed` also requires a valid timestamp."""
    return f"""(
    SELECT *, {by_last_dot("src")} AS src_ip, {by_last_dot("dst")} AS dst_ip, {MICROS} AS us,
        if(regexp_full_match(detail, '[0-9]{{1,9}}'), TRY_CAST(detail AS BIGINT), 0) AS bytes
    FROM {trace}
    WHERE protocol = 'tcp' AND contains(src, '.') AND contains(dst, '.')
        AND {VALID_TIME if timed else "true"})"""


CORPUS_WORDS = """(
    SELECT book_id, line_no, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word
    FROM corpus_lines)"""

# CTEs for triangles and per-vertex triangle counts. Requires a preceding `edges (v1, v2)` CTE.
TRIANGLE_CTES = """
arcs AS (SELECT v1 AS src, v2 AS dst FROM edges UNION ALL SELECT v2, v1 FROM edges),
degrees AS (SELECT src AS vertex, count(*) AS degree FROM arcs GROUP BY src),
triangles AS (
    SELECT a.v1, a.v2, b.v2 AS v3
    FROM edges a JOIN edges b ON a.v2 = b.v1 JOIN edges c ON c.v1 = a.v1 AND c.v2 = b.v2),
corners AS (
    SELECT vertex, count(*) AS n_triangles
    FROM (SELECT unnest([v1, v2, v3]) AS vertex FROM triangles) GROUP BY vertex)"""
