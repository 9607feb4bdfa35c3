"""DuckDB reference SQL for the queries on the article dump."""


def _parsed_articles_sql(lines_table: str) -> str:
    return f"""(
    SELECT *, substr(line, id_at + 4, greatest(url_at - id_at - 4, 0)) AS doc_id,
           substr(line, body_at + 2, greatest(length(line) - body_at - 7, 0)) AS body
    FROM (
        SELECT *, strpos(line, 'id="') AS id_at, strpos(line, '" url=') AS url_at,
               strpos(line, '">') AS body_at
        FROM {lines_table})
    WHERE id_at > 0 AND url_at > 0 AND body_at > 0)"""


def terms_sql(text_expr: str) -> str:
    """Build a SQL expression that tokenizes ``text_expr`` into a list of terms."""
    return f"regexp_extract_all(lower(regexp_replace({text_expr}, '[^A-Za-z]', ' ', 'g')), '[a-z]+')"


def index_sql(lines_table: str = "article_lines") -> str:
    """Build the CTEs that derive ``vocabulary`` and ``weights`` from dump lines."""
    return f"""
    articles AS {_parsed_articles_sql(lines_table)},
    tokens AS (SELECT doc_id, unnest({terms_sql("body")}) AS term FROM articles),
    counts AS (SELECT doc_id, term, count(*) AS occurrences FROM tokens GROUP BY ALL),
    terms AS (
        SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS pos,
               count(*) AS occurrences, count(DISTINCT doc_id) AS df
        FROM tokens GROUP BY term),
    vocabulary AS (
        SELECT *, ln((SELECT count(*) FROM {lines_table}) / df) AS idf FROM terms WHERE pos < 20000),
    weights AS (
        SELECT doc_id, term, pos, c.occurrences,
               c.occurrences / sum(c.occurrences) OVER (PARTITION BY doc_id) AS tf,
               tf * idf AS weight
        FROM counts c JOIN vocabulary USING (term))"""


_INDEX = index_sql()
_LATEST_REVISIONS = f"""
    winners AS (
        SELECT * FROM {_parsed_articles_sql("article_revisions")}
        QUALIFY row_number() OVER (
            PARTITION BY doc_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1)"""

TAGGED_LINES_SQL = """
SELECT line_id, line FROM article_lines WHERE contains(line, 'id') AND contains(line, 'url=')"""

PARSED_ARTICLES_SQL = (
    f"SELECT line_id, doc_id, body FROM {_parsed_articles_sql('article_lines')}"
)

LINE_TERMS_SQL = f"""
SELECT line_id, doc_id, {terms_sql("body")} AS terms FROM {_parsed_articles_sql("article_lines")}"""

TERM_OCCURRENCES_SQL = f"WITH {_INDEX} SELECT * FROM tokens"

ENCODED_OCCURRENCES_SQL = f"""
WITH {_INDEX} SELECT doc_id, pos FROM tokens JOIN vocabulary USING (term)"""

LINE_REPORT_SQL = f"""
WITH {_INDEX},
    indexed AS (
        SELECT line_id FROM (SELECT line_id, unnest({terms_sql("body")}) AS term FROM articles)
        JOIN vocabulary USING (term)),
    shared AS (SELECT doc_id FROM articles GROUP BY doc_id HAVING count(*) > 1),
    judged AS (
        SELECT l.file_name, doc_id IN (SELECT doc_id FROM shared) AS has_shared_id,
               CASE WHEN NOT (contains(l.line, 'id') AND contains(l.line, 'url='))
                         THEN 'not_article'
                    WHEN doc_id IS NULL THEN 'malformed'
                    WHEN NOT regexp_matches(body, '[A-Za-z]') THEN 'no_terms'
                    WHEN line_id NOT IN (SELECT line_id FROM indexed) THEN 'no_vocabulary'
                    ELSE 'indexed' END AS verdict
        FROM article_lines l LEFT JOIN articles USING (line_id))
SELECT file_name, verdict, count(*) AS n_lines, count(*) FILTER (has_shared_id) AS n_shared_id
FROM judged GROUP BY ALL"""

TERM_COUNTS_SQL = f"WITH {_INDEX} SELECT term, occurrences, df AS articles FROM terms"

VOCABULARY_SQL = f"WITH {_INDEX} SELECT term, pos, occurrences FROM vocabulary"

VOCABULARY_STATISTICS_SQL = f"WITH {_INDEX} SELECT * FROM vocabulary"

VOCABULARY_COVERAGE_SQL = f"""
WITH {_INDEX}
SELECT vocabulary_size, count(DISTINCT term) AS terms,
       coalesce(sum(occurrences), 0)::BIGINT AS tokens,
       sum(occurrences) / (SELECT sum(occurrences) FROM counts) AS token_share,
       count(DISTINCT doc_id) AS articles, count(doc_id) AS entries
FROM (VALUES (100), (1000), (5000), (20000), (100000)) sizes(vocabulary_size)
LEFT JOIN (SELECT c.*, pos FROM counts c JOIN terms USING (term)) ON pos < vocabulary_size
GROUP BY vocabulary_size"""

ENCODED_ARTICLES_SQL = f"""
WITH {_INDEX}
SELECT doc_id, list(pos ORDER BY pos) FILTER (pos IS NOT NULL) AS positions,
       count(pos) AS n_known, count(*) - count(pos) AS n_unknown
FROM tokens LEFT JOIN vocabulary USING (term) GROUP BY doc_id HAVING count(pos) > 0"""

TERM_FREQUENCY_SQL = f"WITH {_INDEX} SELECT doc_id, term, occurrences, tf FROM weights"

DOCUMENT_FREQUENCY_SQL = f"WITH {_INDEX} SELECT term, df FROM vocabulary"

INVERSE_DOC_FREQUENCY_SQL = f"WITH {_INDEX} SELECT term, df, idf FROM vocabulary"

TFIDF_WEIGHTS_SQL = f"WITH {_INDEX} SELECT doc_id, term, pos, weight FROM weights"

REVISED_WEIGHTS_SQL = f"""
WITH {_LATEST_REVISIONS},
    replaced AS (SELECT line_id FROM {_parsed_articles_sql("article_lines")} SEMI JOIN winners USING (doc_id)),
    revised AS (
        SELECT line FROM article_lines ANTI JOIN replaced USING (line_id)
        UNION ALL SELECT line FROM winners),
    {index_sql("revised")}
SELECT doc_id, term, pos, weight FROM weights"""

ARTICLE_KEYWORDS_SQL = f"""
WITH {_INDEX}
SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term))::INT AS place,
       term, weight
FROM weights QUALIFY place <= 10"""

FULL_WIDTH_VECTORS_SQL = f"""
WITH {_INDEX},
    cells AS (
        SELECT doc_id, unnest(range((SELECT count(*) FROM vocabulary))) AS pos
        FROM (SELECT DISTINCT doc_id FROM weights)),
    dense AS (
        SELECT doc_id, list(coalesce(tf, 0) ORDER BY pos) AS tf
        FROM cells LEFT JOIN weights USING (doc_id, pos) GROUP BY doc_id)
SELECT doc_id, tf, [(cell > 0)::INT FOR cell IN tf] AS presence FROM dense"""

DENSE_FREQUENCIES_SQL = f"SELECT doc_id, tf AS vector FROM ({FULL_WIDTH_VECTORS_SQL})"

TERM_PRESENCE_SQL = (
    f"SELECT doc_id, presence AS present FROM ({FULL_WIDTH_VECTORS_SQL})"
)

VECTOR_CHECKSUMS_SQL = f"""
WITH {_INDEX}
SELECT doc_id, (SELECT count(*) FROM vocabulary)::INT AS n_values,
       (count(*) FILTER (weight > 0))::INT AS n_nonzero,
       sum(weight) AS value_sum, sum(weight * pos) AS position_sum
FROM weights GROUP BY doc_id"""

FROZEN_IDF_VECTORS_SQL = f"""
WITH {_INDEX}, {_LATEST_REVISIONS},
    new_tokens AS (SELECT doc_id, revision_id, unnest({terms_sql("body")}) AS term FROM winners)
SELECT doc_id, term, weight, NULL::BIGINT AS revision_id
FROM weights ANTI JOIN winners USING (doc_id)
UNION ALL
SELECT doc_id, term, idf * count(*) / sum(count(*)) OVER (PARTITION BY doc_id), revision_id
FROM new_tokens JOIN vocabulary USING (term) GROUP BY doc_id, term, idf, revision_id"""
