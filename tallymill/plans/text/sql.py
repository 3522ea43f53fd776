"""DuckDB SQL equivalents of the text queries that have exact results."""

from tallymill.plans.sql_fragments import CORPUS_WORDS, word_pairs

_WHITESPACE_TOKENS = r"regexp_extract_all(line, '[^ \t\n\v\f\r]+')"
_HAS_EMPTY_WORD = (
    r"(line = '' OR regexp_matches(line, '^[ \t\n\v\f\r]+[^ \t\n\v\f\r]'))"
)
_WORD_PAIRS = word_pairs("corpus_lines")

# Split lines at each word with leading punctuation.
_LINE_SEGMENTS = r"""(
    SELECT unnest(string_split(regexp_replace(lower(line),
        '[ \t\r\f][^a-z0-9 \t\r\f]+([a-z0-9])', chr(10) || '\1', 'g'), chr(10))) AS line
    FROM corpus_lines)"""

_DOCUMENT_LINES = (
    r"(SELECT lang, unnest(string_split_regex(text, '[\r\n]')) line FROM documents)"
)

WORD_COUNT = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WHITESPACE_TOKENS}) AS word FROM corpus_lines)
GROUP BY word"""

WORD_COUNT_WITH_EMPTY = f"""{WORD_COUNT}
UNION ALL SELECT '', count(*) FROM corpus_lines WHERE {_HAS_EMPTY_WORD} HAVING count(*) > 0"""

BIGRAM_COUNTS = f"""
SELECT word1 || ' ' || word2 AS bigram, count(*) AS n FROM {word_pairs(_LINE_SEGMENTS)}
GROUP BY bigram"""

TOP_BIGRAMS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, bigram))::INTEGER AS place, bigram, n
FROM ({BIGRAM_COUNTS}) QUALIFY place <= 10"""

MERGE_BIGRAM_COUNTS = f"""
SELECT word1 || ' ' || word2 AS bigram, count(*) AS n, count(DISTINCT book_id) AS n_books
FROM {_WORD_PAIRS} GROUP BY bigram"""

WORD_RANK_COVERAGE = f"""
SELECT word, n, row_number() OVER by_rank AS place, (sum(n) OVER by_rank)::BIGINT AS n_so_far,
    n_so_far / (sum(n) OVER ())::DOUBLE AS coverage
FROM (SELECT word, count(*) AS n FROM {CORPUS_WORDS} GROUP BY word)
WINDOW by_rank AS (ORDER BY n DESC, word)"""

BOOK_TOKEN_TOTALS = f"""
SELECT book_id, count(*) AS n_lines, sum(len({_WHITESPACE_TOKENS}))::BIGINT AS n_plain,
    count(*) FILTER {_HAS_EMPTY_WORD} AS n_empty,
    sum(len(regexp_extract_all(lower(line), '[a-z0-9_]+')))::BIGINT AS n_word,
    sum(len(words))::BIGINT AS n_alnum,
    len(list_distinct(flatten(list(words)))) AS n_distinct_alnum
FROM (SELECT *, regexp_extract_all(lower(line), '[a-z0-9]+') AS words FROM corpus_lines)
GROUP BY book_id"""

BOOK_KEYWORDS = f"""
WITH counts AS (SELECT book_id, word, count(*) AS n FROM {CORPUS_WORDS} GROUP BY ALL),
scores AS (
    SELECT *, n * ln((SELECT count(DISTINCT book_id) FROM corpus_lines)
        / count(*) OVER (PARTITION BY word)) AS score
    FROM counts)
SELECT book_id,
    (row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word))::INTEGER place,
    word, n, score
FROM scores QUALIFY place <= 10"""

BIGRAM_COLLOCATIONS = f"""
SELECT word1, word2, n, (n * sum(n) OVER ())::DOUBLE
    / (sum(n) OVER (PARTITION BY word1) * sum(n) OVER (PARTITION BY word2))::DOUBLE AS lift
FROM (SELECT word1, word2, count(*) AS n FROM {_WORD_PAIRS} GROUP BY ALL) QUALIFY n >= 5"""

NEXT_WORD_MODEL = f"""
SELECT word1 AS word,
    (row_number() OVER (PARTITION BY word1 ORDER BY n DESC, word2))::INTEGER AS place,
    word2 AS next_word, n / (sum(n) OVER (PARTITION BY word1))::DOUBLE AS probability
FROM (SELECT word1, word2, count(*) AS n FROM {_WORD_PAIRS} GROUP BY ALL) QUALIFY place <= 3"""

PARAGRAPH_TRIGRAMS = """
WITH lines AS (
    SELECT *, count(*) FILTER (len(words) = 0)
        OVER (PARTITION BY book_id ORDER BY line_no) AS paragraph
    FROM (SELECT *, regexp_extract_all(lower(line), '[a-z0-9]+') AS words FROM corpus_lines)),
paragraphs AS (
    SELECT flatten(list(words ORDER BY line_no)) AS words FROM lines GROUP BY book_id, paragraph)
SELECT trigram, count(*) AS n
FROM (SELECT unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS trigram
    FROM paragraphs)
WHERE trigram IS NOT NULL GROUP BY trigram"""

WORD_INDEX = f"""
SELECT word, book_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM {CORPUS_WORDS} GROUP BY word, book_id"""

TOP_BIGRAMS_BY_LANG = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY n DESC, bigram))::INTEGER AS place,
    bigram, n
FROM (SELECT lang, word1 || ' ' || word2 AS bigram, count(*) AS n
    FROM {word_pairs(_DOCUMENT_LINES)} GROUP BY ALL)
QUALIFY place <= 10"""
