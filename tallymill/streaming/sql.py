"""DuckDB batch queries that compute the exact final results of the streaming jobs."""

from tallymill.plans.filestore.sql import FILE_CHECKSUMS
from tallymill.plans.firewall.sql import BLOCKED_SOURCES, FIREWALL_LOG
from tallymill.plans.graph.sql import VERTEX_CLUSTERING
from tallymill.plans.sql_fragments import CORPUS_WORDS, VALID_TIME, tcp_rows
from tallymill.plans.text.sql import MERGE_BIGRAM_COUNTS

_PACKETS = tcp_rows("packet_trace", timed=True)

STREAM_WORD_COUNTS = f"SELECT word, count(*) AS n FROM {CORPUS_WORDS} GROUP BY word"

STREAM_TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS place, word, n
FROM ({STREAM_WORD_COUNTS}) QUALIFY place <= 11"""

STREAM_TOP_BIGRAMS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, bigram))::INTEGER AS place, bigram, n
FROM ({MERGE_BIGRAM_COUNTS}) QUALIFY place <= 11"""

STREAM_FIREWALL_LOG = FIREWALL_LOG

STREAM_BLOCKED_SOURCES = f"""
SELECT (row_number() OVER (ORDER BY n_blocked DESC, src_ip NULLS FIRST))::INTEGER AS place, *
FROM ({BLOCKED_SOURCES}) QUALIFY place <= 10"""

STREAM_TRACE_INGEST = f"""
SELECT if({VALID_TIME}, TRY_CAST(time_text[:2] AS INTEGER), NULL) AS hour_of_day,
    CASE WHEN NOT {VALID_TIME} THEN 'bad_time'
        WHEN ip IS NULL OR src IS NULL OR dst IS NULL OR protocol IS NULL THEN 'incomplete'
        WHEN ip NOT IN ('IP', 'IP6') THEN 'not_ip' ELSE 'ok' END AS status,
    count(DISTINCT (capture_id, line_no)) AS n_lines
FROM packet_trace GROUP BY hour_of_day, status"""

STREAM_FANOUT_ALERTS = f"""
SELECT src_ip, count(*) AS n_destinations, list(first_time ORDER BY first_time)[20] AS alert_time
FROM (SELECT src_ip, dst_ip, min(time_text) AS first_time FROM {_PACKETS} GROUP BY ALL)
GROUP BY src_ip HAVING n_destinations >= 20"""

STREAM_TRAFFIC_WINDOWS = f"""
SELECT start_minute, count(*) AS n_packets, sum(bytes)::BIGINT AS n_bytes, max(bytes) AS max_bytes
FROM (SELECT (us // 60000000 - unnest(range(5)))::INTEGER AS start_minute, bytes FROM {_PACKETS})
GROUP BY start_minute"""

STREAM_HOST_SESSIONS = f"""
WITH gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY src_ip ORDER BY us) AS gap FROM {_PACKETS}),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY src_ip ORDER BY us) AS number
    FROM gaps)
SELECT src_ip, min(time_text) AS first_time, max(time_text) AS last_time, count(*) AS n_packets
FROM numbered GROUP BY src_ip, number"""

STREAM_TRIANGLE_COUNTS = f"""
SELECT vertex, n_triangles FROM ({VERTEX_CLUSTERING}) WHERE n_triangles > 0"""

STREAM_FILE_CHECKSUMS = f"SELECT file_path, n_bytes, checksum FROM ({FILE_CHECKSUMS})"
