"""DuckDB reference SQL for the word queries."""

_ALL_TOKENS = "string_split(line, ' ')"
_TRIMMED_TOKENS = """
    CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"""

LINES_SQL = "SELECT line FROM text_lines"

LINE_COUNT_SQL = "SELECT count(*) AS n_lines FROM text_lines"

LINES_PER_FILE_SQL = (
    "SELECT file_name, count(*) AS n_lines FROM text_lines GROUP BY ALL"
)

LINE_WORDS_SQL = f"SELECT line_id, {_ALL_TOKENS} AS words FROM text_lines"

LINE_WORDS_TRIMMED_SQL = f"SELECT line_id, {_TRIMMED_TOKENS} AS words FROM text_lines"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({_ALL_TOKENS}) AS word FROM text_lines)
GROUP BY ALL"""

WORD_COUNT_TRIMMED_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({_TRIMMED_TOKENS}) AS word FROM text_lines)
GROUP BY ALL"""

REPORTED_WORD_COUNTS_SQL = f"""
SELECT *, word || ': ' || occurrences AS report_line FROM ({WORD_COUNT_SQL})"""

REPORT_LINES_SQL = f"SELECT report_line FROM ({REPORTED_WORD_COUNTS_SQL})"

SAVED_WORD_COUNTS_SQL = f"""
SELECT *, '(' || word || ',' || occurrences || ')' AS saved_line FROM ({WORD_COUNT_TRIMMED_SQL})"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word))::INT AS place,
       word, count(*) AS occurrences
FROM (SELECT file_name, unnest({_ALL_TOKENS}) AS word FROM text_lines)
WHERE word <> ''
GROUP BY file_name, word
QUALIFY place <= 10"""
