"""DuckDB SQL for the record queries with exact results."""

from tallymill.plans.sql_fragments import byte_values

_RECORDS = """(
    SELECT split_part(line, chr(9), 1) AS rec_key, substr(line, length(rec_key) + 2) AS rec_value,
        length(rec_key) = 15 AS key_right, length(rec_value) = 40 AS value_right
    FROM record_lines)"""

SORT_RECORDS = f"""
SELECT len(list_filter(['A', 'B', 'C', 'D ', 'E', 'F', 'G', 'H', 'I'],
    lambda boundary: rec_key > boundary))::INTEGER AS bucket, rec_key, rec_value
FROM {_RECORDS} WHERE key_right OR value_right"""

VERIFY_SORTED_OUTPUT = f"""
SELECT bucket, count(*) AS n_records, min(rec_key) AS first_key, max(rec_key) AS last_key,
    bit_xor(list_bit_xor({byte_values("encode(rec_key || rec_value)")})) AS checksum
FROM ({SORT_RECORDS}) GROUP BY bucket"""

VALIDATE_RECORDS_STRICT = f"""
SELECT if(key_right, if(value_right, 'ok', 'bad_value'), if(value_right, 'bad_key', 'bad_both'))
    AS status, count(*) AS n_records, count(DISTINCT rec_key) AS n_keys
FROM {_RECORDS} GROUP BY status"""

MERGE_SORTED_RECORDS = f"""
SELECT row_number() OVER (ORDER BY rec_key, rec_value) AS place, rec_key, rec_value
FROM {_RECORDS} WHERE key_right OR value_right"""
