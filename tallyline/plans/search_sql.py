"""DuckDB reference SQL for the exact search and topic queries."""

from tallyline.plans.articles_sql import index_sql, terms_sql

_SEARCH = f"""{index_sql()},
    asked AS (SELECT query_id, unnest({terms_sql("query_text")}) AS term FROM search_queries),
    query_weights AS (
        SELECT query_id, term, pos, count(*) / sum(count(*)) OVER (PARTITION BY query_id) AS tf,
               tf * idf AS weight
        FROM asked JOIN vocabulary USING (term) GROUP BY query_id, term, pos, idf),
    matches AS (
        SELECT query_id, doc_id, count(*)::INT AS shared_terms, sum(q.weight * w.weight) AS score
        FROM query_weights q JOIN weights w USING (term) GROUP BY ALL),
    indexed AS (SELECT doc_id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY ALL),
    answerable AS (
        SELECT query_id, asked_at, k, sqrt(sum(weight * weight)) AS query_norm
        FROM search_queries JOIN query_weights USING (query_id) GROUP BY ALL),
    contest AS (
        SELECT query_id, asked_at, k, doc_id, coalesce(score, 0) AS score,
               coalesce(score / nullif(norm * query_norm, 0), 0) AS similarity
        FROM answerable JOIN indexed ON k >= 1 LEFT JOIN matches USING (query_id, doc_id)),
    labels AS (
        SELECT DISTINCT doc_id, topic FROM article_topics SEMI JOIN indexed USING (doc_id)
        WHERE topic IS NOT NULL),
    profiles AS (
        SELECT topic, term, sum(weight) / articles AS mean_weight, articles
        FROM weights
        JOIN (SELECT *, count(*) OVER (PARTITION BY topic) AS articles FROM labels) USING (doc_id)
        GROUP BY topic, term, articles)"""


def _top_k_sql(score_column: str, candidates: str = "contest") -> str:
    return f"""(
    SELECT *, (row_number() OVER (
        PARTITION BY query_id ORDER BY round({score_column}, 9) DESC, doc_id))::INT AS place
    FROM {candidates} QUALIFY place <= k)"""


_NEIGHBOUR_VOTES = f"""(
    SELECT *, count(*) OVER (PARTITION BY query_id) AS neighbours
    FROM {_top_k_sql("score", "contest SEMI JOIN labels USING (doc_id)")}
    ) JOIN labels USING (doc_id)"""

ENCODED_SEARCHES_SQL = f"""
WITH {_SEARCH} SELECT query_id, pos FROM asked JOIN vocabulary USING (term)"""

QUERY_VECTORS_SQL = f"WITH {_SEARCH} SELECT * FROM query_weights"

MISSED_QUERY_TERMS_SQL = f"""
WITH {_SEARCH}
SELECT term, count(DISTINCT query_id) AS queries,
       coalesce(max(occurrences), 0) AS occurrences, coalesce(max(df), 0) AS articles
FROM asked ANTI JOIN vocabulary USING (term) LEFT JOIN terms USING (term) GROUP BY term"""

MATCH_SCORES_SQL = f"WITH {_SEARCH} SELECT * FROM matches"

NEAREST_ARTICLES_SQL = f"""
WITH {_SEARCH} SELECT query_id, place, doc_id, score FROM {_top_k_sql("score")}"""

TERM_CONTRIBUTIONS_SQL = f"""
WITH {_SEARCH}
SELECT query_id, place, doc_id, term, q.weight * w.weight AS contribution
FROM {_top_k_sql("score")} JOIN query_weights q USING (query_id) JOIN weights w USING (doc_id, term)"""

TIMED_ANSWERS_SQL = f"""
WITH {_SEARCH} SELECT query_id, place, asked_at, doc_id, score FROM {_top_k_sql("score")}"""

NEAREST_BY_COSINE_SQL = f"""
WITH {_SEARCH} SELECT query_id, place, doc_id, similarity FROM {_top_k_sql("similarity")}"""

WINNING_ARTICLES_SQL = f"""
WITH {_SEARCH}
SELECT query_id, doc_id, count(*) AS votes, max(score) AS score
FROM {_top_k_sql("score")} GROUP BY query_id, doc_id
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, min(place)) = 1"""

TOPIC_VOTES_SQL = f"""
WITH {_SEARCH}
SELECT query_id, topic, count(*) AS votes, min(place) AS best_place FROM {_NEIGHBOUR_VOTES} GROUP BY ALL"""

SEARCH_TOPICS_SQL = f"""
WITH {_SEARCH}
SELECT query_id, topic, count(*) AS votes, neighbours
FROM {_NEIGHBOUR_VOTES} GROUP BY query_id, topic, neighbours
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, min(place), topic) = 1"""

TOPIC_KEYWORDS_SQL = f"""
WITH {_SEARCH}
SELECT topic,
       (row_number() OVER (
           PARTITION BY topic ORDER BY round(mean_weight, 9) DESC, term))::INT AS place,
       term, mean_weight, articles
FROM profiles QUALIFY place <= 10"""

CLOSEST_PROFILE_SQL = f"""
WITH {_SEARCH},
    lengths AS (
        SELECT topic, sqrt(sum(mean_weight * mean_weight)) AS topic_norm
        FROM profiles GROUP BY ALL),
    products AS (
        SELECT doc_id, topic, sum(weight * mean_weight) AS product
        FROM weights JOIN profiles USING (term) GROUP BY ALL),
    choices AS (
        SELECT doc_id, norm, unnest((SELECT list(topic) FROM lengths)) AS topic
        FROM indexed ANTI JOIN labels USING (doc_id))
SELECT doc_id, topic, coalesce(product / nullif(norm * topic_norm, 0), 0) AS similarity
FROM choices JOIN lengths USING (topic) LEFT JOIN products USING (doc_id, topic)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(similarity, 9) DESC, topic) = 1"""
