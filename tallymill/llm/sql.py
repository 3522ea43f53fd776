"""DuckDB reference queries for the SQL-expressible operators, evaluating every word window."""

REPEAT_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER next_20 AS spelling, count(*) OVER next_20 AS length
    FROM placed WINDOW next_20 AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, word,
        length = 20 AND row_number() OVER (PARTITION BY spelling ORDER BY doc_id, place) > 1 again
    FROM windows),
judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

_FOLDED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_FOLDED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_FOLDED_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id,
        unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_13
    FROM placed),
hits AS (
    SELECT doc_id, item_id, place + unnest(range(length)) AS place
    FROM ahead, (SELECT DISTINCT len(phrase) AS length FROM windows), windows
    WHERE phrase = next_13[:length] AND len(phrase) = length),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id)) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)"""
