"""Brute-force DuckDB SQL reference queries for the search jobs, run over the input tables."""

from spokework.documents.duckdb_sql import CURRENT_CHUNKS
from spokework.search.answers import (
    ABSTENTION_MESSAGE,
    NO_CONTEXT_NOTICE,
    THANK_YOU_MESSAGE,
)

_KEY = "doc_id, page_index, chunk_index"
_IS_ASKED = r"regexp_matches(question, '[^\t-\r\x{85}\p{Z}]')"
_RANK = f"(row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, {_KEY}))::INT"


def _term_counts_sql(rows: str, key: str, text: str) -> str:
    return rf"""
    SELECT {key}, term, count(*)::INT AS term_count
    FROM (SELECT {key}, lower(unnest(regexp_extract_all({text}, '[A-Za-z0-9]+'))) AS term
          FROM ({rows})
          UNION ALL
          FROM (SELECT {key}, substr({text}, unnest(range(1, length({text}))), 2) AS term
                FROM ({rows}))
          WHERE regexp_full_match(term, '[\x{{3041}}-\x{{30FF}}\x{{4E00}}-\x{{9FFF}}]{{2}}'))
    GROUP BY ALL
    """


def _valid_embeddings_sql(rows: str) -> str:
    return f"""
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM ({rows})
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0
    """


def _nearest_chunks_sql(k: int, condition: str = "true") -> str:
    return f"""
    SELECT *, {_RANK} AS rank
    FROM (SELECT question_id, {_KEY}, chunk_text, keyword,
                 list_cosine_similarity(q.embedding, c.embedding) AS score
          FROM ({_valid_embeddings_sql(f"FROM questions WHERE {_IS_ASKED}")}) q
          JOIN ({_valid_embeddings_sql(CURRENT_CHUNKS)}) c ON {condition})
    QUALIFY rank <= {k}
    """


_POSTINGS = f"""
SELECT *, sqrt(sum((term_count * rarity) ** 2) OVER (PARTITION BY {_KEY})) AS norm
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS chunk_frequency,
             1 + ln((SELECT count(*) + 1 FROM ({CURRENT_CHUNKS})) / (chunk_frequency + 1)) AS rarity
      FROM ({_term_counts_sql(CURRENT_CHUNKS, _KEY, "chunk_text")}))
"""

BUILD_SEARCH_INDEX = f"""
SELECT {_KEY}, term, term_count, chunk_frequency, term_count * rarity / norm AS weight
FROM ({_POSTINGS})
"""

REFRESH_SEARCH_INDEX = f"""
WITH earlier AS (
    SELECT DISTINCT * FROM terms_chunks WHERE loaded_at < '2019-03-01'
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY doc_id)
), actions AS (
    SELECT {_KEY},
           CASE WHEN earlier.loaded_at IS NULL THEN 'added'
                WHEN later.loaded_at IS NULL THEN 'removed'
                WHEN earlier.chunk_text IS DISTINCT FROM later.chunk_text THEN 'changed'
                ELSE 'kept' END AS action
    FROM earlier FULL JOIN ({CURRENT_CHUNKS}) later USING ({_KEY})
)
SELECT {_KEY}, action, if(action = 'removed', NULL, count(term))::INT AS distinct_terms,
       if(action = 'removed', NULL, coalesce(max(postings.norm), 0)) AS norm
FROM actions LEFT JOIN ({_POSTINGS}) postings USING ({_KEY})
GROUP BY {_KEY}, action
"""

TERM_SEARCH = f"""
WITH postings AS ({_POSTINGS}),
asked AS (
    SELECT question_id, term, term_count * rarity
           / sqrt(sum((term_count * rarity) ** 2) OVER (PARTITION BY question_id)) AS weight
    FROM ({_term_counts_sql("FROM questions", "question_id", "question")})
    JOIN (SELECT DISTINCT term, rarity FROM postings) USING (term)
)
SELECT question_id, {_RANK} AS rank, {_KEY}, score
FROM (SELECT question_id, {_KEY}, sum(weight * term_count * rarity / norm) AS score
      FROM asked JOIN postings USING (term) GROUP BY ALL)
QUALIFY rank <= 5
"""

QUOTE_BEST_CHUNK = f"""
SELECT question_id, rank IS NULL AS abstained, {_KEY}, chunk_text AS evidence,
       '{THANK_YOU_MESSAGE}' || chr(10) || if(abstained, '{ABSTENTION_MESSAGE}', evidence) AS answer
FROM questions
LEFT JOIN (FROM ({TERM_SEARCH}) JOIN ({CURRENT_CHUNKS}) USING ({_KEY}) WHERE rank = 1)
    USING (question_id)
WHERE {_IS_ASKED}
"""

VECTOR_SEARCH = f"SELECT question_id, rank, {_KEY}, chunk_text, score FROM ({_nearest_chunks_sql(5)})"

SEARCH_FILTERED = f"""
SELECT question_id, rank, {_KEY}, score
FROM ({_nearest_chunks_sql(5, "page_filter IS NULL OR page_filter = page_index")})
"""

ASSEMBLE_CONTEXT = rf"""
SELECT question_id, count(rank)::INT AS hits,
       coalesce(string_agg(
           '[page_index=' || page_index || if(keyword <> '', ' | keyword=' || keyword, '') || e']\n'
           || coalesce(chunk_text, ''), e'\n\n---\n\n' ORDER BY rank), '') AS context
FROM questions LEFT JOIN ({_nearest_chunks_sql(4)}) USING (question_id)
WHERE {_IS_ASKED}
GROUP BY question_id
"""

BUILD_RAG_PROMPT = rf"""
SELECT question_id, hits > 0 AS has_context,
       e'\n\nAnswer from the excerpts only.\n\n[お客様からの質問]\n' || question
       || e'\n\n[利用規約抜粋]\n' || if(has_context, context, '{NO_CONTEXT_NOTICE}') || e' \n\n'
           AS final_prompt
FROM questions JOIN ({ASSEMBLE_CONTEXT}) USING (question_id)
"""

RAG_ANSWER = f"""
SELECT question_id, question, if(hits IS NULL, 'rejected', 'answered') AS status,
       if(hits IS NULL, NULL, 'stand_in') AS model, context, final_prompt,
       sha256(final_prompt) AS answer
FROM questions
LEFT JOIN ({ASSEMBLE_CONTEXT}) USING (question_id)
LEFT JOIN ({BUILD_RAG_PROMPT}) USING (question_id)
"""
