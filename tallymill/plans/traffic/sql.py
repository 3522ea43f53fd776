"""DuckDB SQL equivalents of the traffic queries that have exact results."""

from tallymill.plans.sql_fragments import (
    DST_PORT,
    MICROS,
    TRIANGLE_CTES,
    VALID_TIME,
    by_last_dot,
    tcp_rows,
    strip_trailing_colon,
)

_PACKETS = tcp_rows("packet_trace")
_TIMED_PACKETS = tcp_rows("packet_trace", timed=True)

TOP_FANOUT = f"""
SELECT (row_number() OVER (ORDER BY n_destinations DESC, src_ip NULLS FIRST))::INTEGER AS place, *
FROM (SELECT {by_last_dot("src")} AS src_ip, count(DISTINCT {by_last_dot("dst")}) AS n_destinations
    FROM packet_trace WHERE protocol = 'tcp' GROUP BY src_ip)
QUALIFY place <= 10"""

HOST_TRAFFIC_PROFILE = f"""
WITH packets AS {_PACKETS},
sent AS (
    SELECT src_ip AS host, count(*) AS n, sum(bytes)::BIGINT AS bytes, count(DISTINCT dst_ip) AS fan
    FROM packets GROUP BY host),
received AS (
    SELECT dst_ip AS host, count(*) AS n, sum(bytes)::BIGINT AS bytes, count(DISTINCT src_ip) AS fan
    FROM packets GROUP BY host)
SELECT host, coalesce(s.n, 0) AS packets_out, coalesce(s.bytes, 0) AS bytes_out,
    coalesce(s.fan, 0) AS fan_out, coalesce(r.n, 0) AS packets_in,
    coalesce(r.bytes, 0) AS bytes_in, coalesce(r.fan, 0) AS fan_in
FROM sent s FULL JOIN received r USING (host)"""

TCP_FLOWS = f"""
WITH packets AS (
    SELECT {strip_trailing_colon("src")} AS sender, least(sender, {strip_trailing_colon("dst")}) AS end_a,
        greatest(sender, {strip_trailing_colon("dst")}) AS end_b, time_text, us, bytes
    FROM {_TIMED_PACKETS}),
gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY end_a, end_b ORDER BY us) AS gap FROM packets),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY end_a, end_b ORDER BY us) AS flow
    FROM gaps)
SELECT end_a, end_b, min(time_text) AS first_time, max(time_text) AS last_time,
    count(*) AS n_packets, sum(if(sender = end_a, bytes, 0))::BIGINT AS bytes_from_a,
    sum(if(sender = end_a, 0, bytes))::BIGINT AS bytes_from_b
FROM numbered GROUP BY end_a, end_b, flow"""

PORT_SCANS = f"""
SELECT src_ip, dst_ip, time_text[:5] AS minute_text, count(DISTINCT {DST_PORT}) AS n_ports,
    count(*) AS n_packets
FROM {_TIMED_PACKETS} GROUP BY src_ip, dst_ip, minute_text HAVING n_ports >= 20"""

TRAFFIC_SPIKES = f"""
WITH minutes AS (
    SELECT dst_ip, (us // 60000000)::INTEGER AS minute_of_day, count(*) AS n_packets
    FROM {_TIMED_PACKETS} GROUP BY ALL)
SELECT m.*, coalesce(sum(b.n_packets), 0)::BIGINT AS n_before
FROM minutes m LEFT JOIN minutes b
    ON m.dst_ip = b.dst_ip AND m.minute_of_day - b.minute_of_day BETWEEN 1 AND 30
WHERE m.minute_of_day >= 30 AND m.n_packets >= 20
GROUP BY m.dst_ip, m.minute_of_day, m.n_packets HAVING 6 * m.n_packets > n_before"""

CAPTURE_QUALITY = f"""
WITH lines AS (
    SELECT capture_id, line_no, if({VALID_TIME}, {MICROS}, NULL) AS us, count(*) AS n
    FROM packet_trace GROUP BY ALL),
delays AS (
    SELECT *, max(us) OVER (PARTITION BY capture_id ORDER BY line_no) - us AS delay FROM lines)
SELECT capture_id, count(*) AS n_lines, sum(n - 1)::BIGINT AS n_copies,
    max(line_no) - min(line_no) + 1 - count(*) AS n_lost, count(*) - count(us) AS n_bad_time,
    count(*) FILTER (delay > 0) AS n_late, coalesce(max(delay), 0) AS max_late_us
FROM delays GROUP BY capture_id"""

HOST_TRIANGLES = f"""
WITH edges AS (
    SELECT DISTINCT least(src_ip, dst_ip) AS v1, greatest(src_ip, dst_ip) AS v2
    FROM {_PACKETS} WHERE src_ip <> dst_ip),{TRIANGLE_CTES}
SELECT vertex AS host, degree AS n_peers, n_triangles FROM degrees JOIN corners USING (vertex)"""

SIMILAR_SOURCES = f"""
WITH reached AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS size
    FROM (SELECT DISTINCT src_ip, dst_ip FROM {_PACKETS}) QUALIFY size >= 10)
SELECT a.src_ip AS src_a, b.src_ip AS src_b, count(*) AS n_common,
    n_common / (a.size + b.size - n_common) AS jaccard
FROM reached a JOIN reached b ON a.dst_ip = b.dst_ip AND a.src_ip < b.src_ip
GROUP BY src_a, src_b, a.size, b.size HAVING 10 * n_common >= 7 * (a.size + b.size - n_common)"""

CONTACT_EXPOSURE = f"""
WITH RECURSIVE packets AS (SELECT DISTINCT src_ip, dst_ip, time_text FROM {_TIMED_PACKETS}),
origin AS (
    SELECT src_ip FROM packets GROUP BY src_ip
    ORDER BY count(DISTINCT dst_ip) DESC, src_ip LIMIT 1),
arrivals (host, arrival) AS (
    SELECT src_ip, '' FROM origin
    UNION
    SELECT dst_ip, min(time_text) FROM arrivals JOIN packets ON host = src_ip
    WHERE time_text > arrival GROUP BY dst_ip)
SELECT host, min(arrival) AS exposed_time FROM arrivals GROUP BY host HAVING exposed_time <> ''"""
