"""What the review jobs return, in DuckDB SQL over the input tables. The tests compare the two."""

import string

from spokework.reviews.topics import ASPECTS, CATEGORIES, OTHER_CATEGORY

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_CASE_FOLD_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_REVIEW_COLUMNS = "review_id, user_id, rating, review_title, review_text, review_date"

_SENTENCES = rf"""
SELECT review_id, place, source_text, coalesce(target_text, source_text) AS english,
       target_text IS NULL AS is_missed
FROM (SELECT review_id, generate_subscripts(pieces, 1) AS place,
             regexp_replace(unnest(pieces), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS source_text
      FROM (SELECT review_id,
                   split(regexp_replace(review_text, '[。！？.!?]', '\0' || chr(10), 'g'), chr(10))
                       AS pieces
            FROM reviews))
LEFT JOIN (SELECT source_text, first(target_text ORDER BY updated_at DESC, target_text) target_text
           FROM translations WHERE src = 'ja' AND dst = 'en' AND target_text IS NOT NULL
           GROUP BY source_text) USING (source_text)
WHERE source_text <> ''
"""


def _word_scores_sql(texts: str, key: str, text: str) -> str:
    return f"""
    SELECT {key}, word, if(is_negated, -weight, weight) AS value
    FROM (SELECT *, lag(word) OVER (PARTITION BY {key} ORDER BY word_no)
                    IN (SELECT lower(term) FROM review_terms WHERE kind = 'negator') AS is_negated
          FROM (SELECT {key}, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS word_no
                FROM (SELECT *, regexp_extract_all({text}, '[A-Za-z]+') AS words FROM ({texts}))))
    LEFT JOIN (SELECT lower(term) AS word, max(weight) AS weight
               FROM review_terms WHERE kind = 'sentiment' GROUP BY word) USING (word)
    """


TRANSLATE_REVIEWS = f"""
SELECT review_id,
       if(review_text IS NULL, NULL, coalesce(string_agg(english, ' ' ORDER BY place), '')) text_en,
       count(place)::INT AS sentences, (count(*) FILTER (is_missed))::INT AS missed
FROM reviews LEFT JOIN ({_SENTENCES}) USING (review_id)
GROUP BY review_id, review_text
"""

UNTRANSLATED_SENTENCES = f"""
SELECT source_text, count(*) AS occurrences FROM ({_SENTENCES}) WHERE is_missed GROUP BY source_text
"""

SENTIMENT_SCORE = f"""
SELECT review_id, if(review_text IS NULL, NULL, coalesce(avg(value), 0)) AS sentiment_score,
       if(review_text IS NULL, NULL, count(value))::INT AS scored_words
FROM reviews
LEFT JOIN ({_word_scores_sql(TRANSLATE_REVIEWS, "review_id", "text_en")}) USING (review_id)
GROUP BY review_id, review_text
"""

ASPECT_SENTIMENT = f"""
WITH words AS ({_word_scores_sql(_SENTENCES, "review_id, place", "english")}),
mentioned AS (
    SELECT review_id, aspect, count(*) AS mentions, max(score) AS best, min(score) AS worst
    FROM (SELECT DISTINCT review_id, place, topic AS aspect
          FROM words JOIN review_terms ON kind = 'aspect' AND lower(term) = word)
    JOIN (SELECT review_id, place, avg(value) AS score FROM words GROUP BY ALL)
        USING (review_id, place)
    GROUP BY ALL
)
SELECT review_id, aspect, if(review_text IS NULL, NULL, coalesce(m.mentions, 0))::INT AS mentions,
       CASE WHEN review_text IS NULL THEN NULL
            WHEN m.mentions IS NULL THEN 'not mentioned'
            WHEN best > 0 AND worst < 0 THEN 'mixed'
            WHEN best > 0 THEN 'positive'
            WHEN worst < 0 THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM (SELECT review_id, review_text, unnest({list(ASPECTS)}) AS aspect FROM reviews)
LEFT JOIN mentioned m USING (review_id, aspect)
"""

FILTER_PRICING_REVIEWS = f"""
SELECT {_REVIEW_COLUMNS}
FROM reviews JOIN ({TRANSLATE_REVIEWS}) USING (review_id)
WHERE list_has_any(
    regexp_extract_all(translate(text_en, {_CASE_FOLD_ARGS}), '[a-z]+'),
    (SELECT list(lower(term)) FROM review_terms WHERE kind = 'aspect' AND topic = 'Pricing'))
"""

CLASSIFY_REVIEWS = f"""
WITH terms AS (
    SELECT translate(term, {_CASE_FOLD_ARGS}) AS folded, topic, max(weight) AS weight
    FROM review_terms
    WHERE kind = 'category' AND topic IN {CATEGORIES} AND term <> '' AND weight IS NOT NULL
    GROUP BY ALL
), scores AS (
    SELECT review_id, topic, sum(weight) AS total
    FROM reviews JOIN terms ON contains(translate(review_text, {_CASE_FOLD_ARGS}), folded)
    GROUP BY ALL HAVING total > 0
), rankings AS (
    SELECT review_id, max(total) AS best,
           list(topic ORDER BY total DESC, list_position({list(CATEGORIES)}, topic)) AS topics
    FROM scores GROUP BY review_id
), outcomes AS (
    SELECT review_id, coalesce(topics, ['{OTHER_CATEGORY}']) AS topics, coalesce(best, 0) AS score
    FROM reviews LEFT JOIN rankings USING (review_id) WHERE review_text IS NOT NULL
)
SELECT review_id, topics[1] AS category, array_to_string(topics, '|') AS ranked_categories, score
FROM reviews LEFT JOIN outcomes USING (review_id)
"""

EXTRACT_KEYWORDS = r"""
WITH counts AS (
    SELECT review_id, term, count(*) AS n
    FROM (SELECT review_id, lower(unnest(regexp_extract_all(
              review_text, '[\x{4E00}-\x{9FFF}]{2,}|[\x{30A1}-\x{30FC}]{2,}|[A-Za-z]{2,}'))) AS term
          FROM reviews)
    GROUP BY ALL
), weights AS (
    SELECT *, n * ln((SELECT count(review_text) FROM reviews) / count(*) OVER (PARTITION BY term)) w
    FROM counts
)
SELECT review_id,
       if(review_text IS NULL, NULL,
          coalesce(array_to_string(list(term ORDER BY round(w, 9) DESC, term)[:3], ', '), ''))
           AS extracted_word
FROM reviews LEFT JOIN weights USING (review_id)
GROUP BY review_id, review_text
"""

ENRICH_REVIEWS = f"""
SELECT {_REVIEW_COLUMNS}, extracted_word, category, text_en, sentiment_score, support_sentiment,
       bicycle_sentiment, application_sentiment, pricing_sentiment,
       pricing_sentiment <> 'not mentioned' AS mentions_pricing
FROM reviews
JOIN ({EXTRACT_KEYWORDS}) USING (review_id)
JOIN ({CLASSIFY_REVIEWS}) USING (review_id)
JOIN ({TRANSLATE_REVIEWS}) USING (review_id)
JOIN ({SENTIMENT_SCORE}) USING (review_id)
JOIN (SELECT review_id,
             max(sentiment) FILTER (aspect = 'Support Service') AS support_sentiment,
             max(sentiment) FILTER (aspect = 'Bicycle') AS bicycle_sentiment,
             max(sentiment) FILTER (aspect = 'Application') AS application_sentiment,
             max(sentiment) FILTER (aspect = 'Pricing') AS pricing_sentiment
      FROM ({ASPECT_SENTIMENT}) GROUP BY review_id) USING (review_id)
"""

REVIEW_CATEGORY_TRENDS = f"""
SELECT date_trunc('month', review_date)::DATE AS review_month, category, count(*) AS num_reviews,
       count(*) FILTER (sentiment_score > 0) AS positive_reviews,
       count(*) FILTER (sentiment_score < 0) AS negative_reviews,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM reviews
JOIN ({CLASSIFY_REVIEWS}) USING (review_id)
JOIN ({SENTIMENT_SCORE}) USING (review_id)
GROUP BY review_month, category
"""

NORMALIZE_ESCAPES = r"""
SELECT review_id,
       replace(replace(replace(coalesce(review_text, ''), '\r\n', chr(10)), '\n', chr(10)),
               '\t', chr(9)) AS display_text,
       replace(display_text, chr(10), '  ' || chr(10)) AS markdown_text,
       length(display_text)::INT AS display_length
FROM reviews
"""
