"""Plain-SQL statements of the word-count jobs in DuckDB SQL, over ``corpus_lines`` as a view.

Each constant states what one job in :mod:`logweave.plans.corpus` returns; the tests compare.
"""

# White-space tokens: runs of characters other than space, tab, LF, CR and form feed.
_WS_TOKENS = r"""
ws AS (
  SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM corpus_lines
)"""

# Single-space tokens: split at U+0020, trailing empty pieces dropped, only-space lines empty.
_SS_TOKENS = r"""
ss AS (
  SELECT file_name, line_no,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM corpus_lines
)"""

TOKENIZE_WHITESPACE_SQL = f"""WITH {_WS_TOKENS}
SELECT file_name, line_no, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos, unnest(t) AS word
FROM ws WHERE len(t) > 0"""

TOKENIZE_SINGLE_SPACE_SQL = f"""WITH {_SS_TOKENS}
SELECT file_name, line_no, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos, unnest(t) AS word
FROM ss WHERE len(t) > 0"""

WHITESPACE_WORD_COUNT_SQL = f"""WITH {_WS_TOKENS}
SELECT word, count(*) AS n FROM (SELECT unnest(t) AS word FROM ws) GROUP BY word"""

SINGLE_SPACE_WORD_COUNT_SQL = f"""WITH {_SS_TOKENS}
SELECT word, count(*) AS n FROM (SELECT unnest(t) AS word FROM ss) GROUP BY word"""

WORD_COUNT_PER_FILE_SQL = f"""WITH {_WS_TOKENS}
SELECT file_name, word, count(*) AS n FROM (SELECT file_name, unnest(t) AS word FROM ws) GROUP BY ALL"""

FILE_KEYWORDS_SQL = f"""WITH {_WS_TOKENS},
counts AS (SELECT file_name, word, count(*) AS n FROM (SELECT file_name, unnest(t) AS word FROM ws) GROUP BY ALL),
weighed AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / files), 6) AS weight
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts)
), ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY weight DESC, word) AS rank FROM weighed)
SELECT file_name, rank, word, n, files, weight FROM ranked WHERE rank <= 10"""

WORD_COLLOCATIONS_SQL = f"""WITH {_WS_TOKENS},
  pairs AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM ws WHERE len(t) > 1),
  counts AS (SELECT p[1] AS first, p[2] AS second, count(*)::DOUBLE AS n FROM pairs GROUP BY ALL),
  sums AS (SELECT *, sum(n) OVER (PARTITION BY first) AS r, sum(n) OVER (PARTITION BY second) AS c, sum(n) OVER () AS m FROM counts),
  cells AS (SELECT *, [n, r - n, c - n, m - r - c + n] AS o, [r * c / m, r * (m - c) / m, (m - r) * c / m, (m - r) * (m - c) / m] AS e FROM sums),
  scored AS (SELECT *, 2 * list_sum([CASE WHEN o[i] > 0 THEN o[i] * ln(o[i] / e[i]) ELSE 0 END FOR i IN [1, 2, 3, 4]]) AS score FROM cells)
SELECT first, second, CAST(n AS BIGINT) AS n, e[1] AS expected, score FROM scored WHERE n >= 5 AND n > e[1] AND score >= 3.84"""
