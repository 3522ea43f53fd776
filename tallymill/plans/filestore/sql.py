"""DuckDB reference queries that compute the exact file store results byte by byte."""

from tallymill.plans.sql_fragments import byte_values


def _unnest_bytes_sql(blocks_table: str) -> str:
    return f"""(
    SELECT file_path, byte_offset + unnest(range(octet_length(payload))) AS position,
        unnest({byte_values("payload")}) AS byte
    FROM {blocks_table})"""


_BYTES = _unnest_bytes_sql("file_blocks")
_CHECKSUM_RANGE_BYTES = (
    f"(SELECT * FROM {_BYTES} WHERE position BETWEEN 1000000000 AND 1000000999)"
)


def _manifest(blocks_table: str) -> str:
    return f"""
SELECT file_path, count(*) AS n_blocks, sum(octet_length(payload))::BIGINT AS n_bytes,
    max(byte_offset + octet_length(payload)) AS file_size,
    coalesce(bit_xor(list_bit_xor({byte_values("payload")})), 0) AS checksum
FROM {blocks_table} GROUP BY file_path"""


FILE_CHECKSUMS = _manifest("file_blocks")

XOR_CHECKSUM = f"""
SELECT file_path, coalesce(bit_xor(byte), 0) AS checksum
FROM (SELECT DISTINCT file_path FROM file_blocks) LEFT JOIN {_CHECKSUM_RANGE_BYTES} USING (file_path)
GROUP BY file_path"""

PAIR_XORS = f"""
WITH bytes AS {_CHECKSUM_RANGE_BYTES},
pairs AS (
    SELECT file_path, unnest(range(500))::INTEGER AS pair_no
    FROM (SELECT DISTINCT file_path FROM bytes))
SELECT p.file_path, pair_no, coalesce(bit_xor(byte), 0) AS pair_xor
FROM pairs p LEFT JOIN bytes b ON p.file_path = b.file_path AND pair_no = position // 2 - 500000000
GROUP BY ALL"""

CHECKSUM_REPORT = f"""
SELECT file_path, coalesce(pairs, repeat('0' || chr(10), 500)) || 'Final Checksum' || chr(10)
    || checksum AS report
FROM ({XOR_CHECKSUM}) LEFT JOIN (
    SELECT file_path, string_agg(pair_xor || chr(10), '' ORDER BY pair_no) AS pairs
    FROM ({PAIR_XORS}) GROUP BY file_path) USING (file_path)"""

VERIFY_MIRROR = f"""
SELECT file_path, f.file_size, f.checksum, m.file_size AS mirror_size,
    m.checksum AS mirror_checksum,
    CASE WHEN m.file_size IS NULL THEN 'missing' WHEN f.file_size IS NULL THEN 'extra'
        WHEN f.file_size <> m.file_size THEN 'size_differs'
        WHEN f.checksum <> m.checksum THEN 'checksum_differs' ELSE 'same' END AS status
FROM ({FILE_CHECKSUMS}) f FULL JOIN ({_manifest("mirror_blocks")}) m USING (file_path)"""

REPAIR_MIRROR = f"""
WITH sizes AS (
    SELECT *, least(coalesce(file_size, 0), coalesce(mirror_size, 0)) AS shared
    FROM ({VERIFY_MIRROR})),
unequal AS (
    SELECT file_path, position,
        position - row_number() OVER (PARTITION BY file_path ORDER BY position) AS run
    FROM {_BYTES} f FULL JOIN {_unnest_bytes_sql("mirror_blocks")} m USING (file_path, position)
    JOIN sizes USING (file_path)
    WHERE coalesce(f.byte, 0) <> coalesce(m.byte, 0) AND position < shared)
SELECT file_path, min(position) AS byte_offset, count(*) AS n_bytes, 'overwrite' AS action
FROM unequal GROUP BY file_path, run
UNION ALL
SELECT file_path, shared, greatest(file_size, mirror_size) - shared,
    CASE WHEN status = 'missing' THEN 'create' WHEN status = 'extra' THEN 'delete'
        WHEN file_size > mirror_size THEN 'append' ELSE 'truncate' END
FROM sizes WHERE file_size IS DISTINCT FROM mirror_size"""

READ_BYTE_RANGES = f"""
WITH requests AS (
    SELECT *, CASE
        WHEN file_path IS NULL OR coalesce(byte_offset, -1) < 0 OR coalesce(n_bytes, -1) < 0
        THEN 'invalid' WHEN file_size IS NULL THEN 'no_file' END AS refusal
    FROM byte_ranges
    LEFT JOIN (SELECT file_path, file_size FROM ({FILE_CHECKSUMS})) USING (file_path)),
wanted AS (
    SELECT range_id, file_path,
        byte_offset + unnest(range(least(n_bytes, file_size - byte_offset))) AS position
    FROM requests WHERE refusal IS NULL),
served AS (
    SELECT range_id, count(*) AS n,
        string_agg(printf('%02X', coalesce(byte, 0) & 255), '' ORDER BY position) AS digits
    FROM wanted LEFT JOIN {_BYTES} USING (file_path, position) GROUP BY range_id)
SELECT range_id, coalesce(refusal, if(coalesce(n, 0) < n_bytes, 'short', 'ok')) AS status,
    if(refusal IS NULL, coalesce(digits, ''), NULL) AS content_hex
FROM requests LEFT JOIN served USING (range_id)"""
