"""DuckDB SQL equivalents of the firewall queries that have exact results."""

from tallymill.plans.sql_fragments import (
    DST_PORT,
    VALID_TIME,
    by_last_dot,
    by_protocol,
    by_suffix,
    tcp_rows,
    strip_trailing_colon,
)

_BLOCKED_JOIN = (
    "conn_trace JOIN firewall_decisions USING (conn_id) WHERE verdict = 'Blocked'"
)
_MATCHING_DECISIONS = "SELECT 1 FROM firewall_decisions d WHERE d.conn_id = c.conn_id"
_OUTCOMES = f"""(
    SELECT *, EXISTS ({_MATCHING_DECISIONS}) AS decided,
        EXISTS ({_MATCHING_DECISIONS} AND verdict = 'Blocked') AS blocked,
        EXISTS ({_MATCHING_DECISIONS} AND verdict = 'Allowed') AS allowed
    FROM conn_trace c)"""

FIREWALL_LOG = f"""
SELECT time_text, conn_id, {by_protocol("src")} AS src_ip, {by_protocol("dst")} AS dst_ip, verdict
FROM {_BLOCKED_JOIN}"""

BLOCKED_SOURCES = f"""
SELECT src_ip, count(time_text) AS n_blocked FROM ({FIREWALL_LOG}) GROUP BY src_ip"""

FIREWALL_LOG_BY_ID = f"""
SELECT time_text, conn_id, {by_suffix("src")} AS src_ip, {by_suffix("dst")} AS dst_ip, verdict
FROM {_BLOCKED_JOIN}"""

BLOCKED_SOURCES_BY_SUFFIX = f"""
SELECT src_ip, count(*) AS n_blocked FROM ({FIREWALL_LOG_BY_ID}) GROUP BY src_ip"""

EXPORT_TRACE_LINES = """
SELECT array_to_string(fields, chr(9)) AS tab_line, array_to_string(fields, ' ') AS space_line,
    '(' || array_to_string(fields, ',') || ')' AS tuple_line
FROM (SELECT list_transform([time_text, conn_id, src, symbol, dst, protocol, detail],
    lambda field: coalesce(field, '')) AS fields FROM conn_trace)"""

ADDRESS_RULE_DIFFERENCES = f"""
SELECT {by_last_dot("address")} AS by_last_dot, {by_protocol("address")} AS by_protocol,
    {by_suffix("address")} AS by_suffix, count(*) AS n_addresses
FROM (SELECT unnest([src, dst]) AS address, protocol FROM conn_trace)
WHERE by_last_dot IS DISTINCT FROM by_protocol OR by_protocol IS DISTINCT FROM by_suffix
GROUP BY ALL"""

FIREWALL_BLOCK_RATES = f"""
SELECT {by_protocol("src")} AS src_ip, count(*) AS n_connections,
    count(*) FILTER (blocked) AS n_blocked, count(*) FILTER (NOT decided) AS n_undecided,
    n_blocked / nullif(n_connections - n_undecided, 0) AS block_rate
FROM {_OUTCOMES} GROUP BY src_ip"""

BLOCKED_SUBNET_ROLLUP = f"""
SELECT 8 * n_groups AS prefix_bits, array_to_string(string_split(host, '.')[:n_groups], '.') subnet,
    count(*) AS n_connections, count(*) FILTER (blocked) AS n_blocked,
    count(DISTINCT host) FILTER (blocked) AS n_blocked_hosts
FROM (SELECT {by_protocol("src")} AS host, blocked, unnest([1, 2, 3]) AS n_groups FROM {_OUTCOMES})
WHERE regexp_full_match(host, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}') GROUP BY ALL"""

TOP_BLOCKED_PORTS_BY_HOUR = f"""
SELECT hour_of_day,
    (row_number() OVER (PARTITION BY hour_of_day ORDER BY n_blocked DESC, dst_port))::INTEGER place,
    dst_port, n_blocked
FROM (SELECT TRY_CAST(time_text[:2] AS INTEGER) AS hour_of_day, {DST_PORT} AS dst_port,
        count(*) AS n_blocked
    FROM {_OUTCOMES}
    WHERE blocked AND protocol IN ('tcp', 'UDP,') AND contains(dst, '.') AND {VALID_TIME}
    GROUP BY ALL)
QUALIFY place <= 3"""

FIREWALL_RECONCILIATION = """
SELECT conn_id, coalesce(t.n, 0) AS n_trace, coalesce(d.n, 0) AS n_decisions,
    coalesce(verdicts, 0) AS n_verdicts,
    CASE WHEN n_trace = 0 THEN 'no_trace' WHEN n_decisions = 0 THEN 'no_decision'
        WHEN n_verdicts > 1 THEN 'conflict' ELSE 'repeated' END AS finding
FROM (SELECT conn_id, count(*) AS n FROM conn_trace GROUP BY conn_id) t
FULL JOIN (SELECT conn_id, count(*) AS n, count(DISTINCT verdict) AS verdicts
    FROM firewall_decisions GROUP BY conn_id) d USING (conn_id)
WHERE conn_id IS NOT NULL AND (n_trace <> 1 OR n_decisions <> 1)"""

UPSERT_LATEST_VERDICTS = """
SELECT conn_id, arg_max(verdict, line_id) AS verdict, max(line_id) AS line_id,
    count(*) AS n_decisions
FROM firewall_decisions WHERE conn_id IS NOT NULL AND verdict IS NOT NULL GROUP BY conn_id"""

RETRIES_AFTER_BLOCK = f"""
WITH attempts AS (SELECT *, {strip_trailing_colon("dst")} AS service FROM {tcp_rows(_OUTCOMES, True)})
SELECT b.conn_id, b.time_text, b.src_ip, b.service, p.time_text AS passed_time,
    p.us - b.us AS wait_us
FROM (SELECT * FROM attempts WHERE blocked) b
ASOF LEFT JOIN (SELECT * FROM attempts WHERE allowed AND NOT blocked) p
    ON b.src_ip = p.src_ip AND b.service = p.service AND b.us < p.us"""

PACKETS_AFTER_BLOCK = f"""
SELECT b.time_text, b.src_ip, b.dst_ip, count(p.us) AS n_packets,
    coalesce(sum(p.bytes), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT time_text, src_ip, dst_ip, us
    FROM {tcp_rows(_OUTCOMES, True)} WHERE blocked) b
LEFT JOIN {tcp_rows("packet_trace", True)} p
    ON b.src_ip = p.src_ip AND b.dst_ip = p.dst_ip AND p.us - b.us BETWEEN 1 AND 300000000
GROUP BY ALL"""

INFER_BLOCK_RULES = f"""
WITH rules AS (
    SELECT protocol, src_ip, dst_ip, dst_port, count(*) AS n_connections,
        count(*) FILTER (blocked) AS n_blocked, grouping(protocol, src_ip, dst_ip, dst_port) AS open
    FROM (SELECT protocol, {by_protocol("src")} AS src_ip, {by_protocol("dst")} AS dst_ip, blocked,
            if(protocol IN ('tcp', 'UDP,') AND contains(dst, '.'), {DST_PORT}, NULL) AS dst_port
        FROM {_OUTCOMES} WHERE decided AND protocol IS NOT NULL)
    GROUP BY CUBE (protocol, src_ip, dst_ip, dst_port)
    HAVING n_connections >= 10 AND 5 * n_blocked >= 4 * n_connections AND open < 15
        AND bit_count(open) + list_count([protocol, src_ip, dst_ip, dst_port]) = 4)
SELECT * EXCLUDE (open) FROM rules r WHERE NOT EXISTS (
    SELECT 1 FROM rules w WHERE w.open <> r.open
        AND (w.protocol IS NULL OR w.protocol = r.protocol)
        AND (w.src_ip IS NULL OR w.src_ip = r.src_ip) AND (w.dst_ip IS NULL OR w.dst_ip = r.dst_ip)
        AND (w.dst_port IS NULL OR w.dst_port = r.dst_port))"""
