"""DuckDB batch queries that compute the expected final output of the streaming jobs."""

from spokework.history.duckdb_sql import MERGE_TRIP_CHANGES
from spokework.reviews.duckdb_sql import ENRICH_REVIEWS
from spokework.search.duckdb_sql import ASSEMBLE_CONTEXT, RAG_ANSWER
from spokework.trips.duckdb_sql import HOURLY_TRIP_STATS, STATION_CENTROIDS
from spokework.weather.duckdb_sql import pair_counts_sql

STREAM_SUMMARY_BOTH_SOURCES = pair_counts_sql("FROM trips")

STREAM_WEATHER_SUMMARY = (
    f"SELECT conditions, num_trips FROM ({STREAM_SUMMARY_BOTH_SOURCES})"
)

STREAM_HOURLY_STATS = HOURLY_TRIP_STATS

STREAM_STATION_CENTROIDS = STATION_CENTROIDS

STREAM_MERGE_CHANGES = MERGE_TRIP_CHANGES

STREAM_ENRICH_REVIEWS = f"""
SELECT review_id, review_date, text_en, category, sentiment_score, mentions_pricing
FROM ({ENRICH_REVIEWS})
"""

STREAM_ANSWER_QUESTIONS = f"""
SELECT question_id, asked_at, status, hits, answer
FROM questions
JOIN ({RAG_ANSWER}) USING (question_id)
LEFT JOIN ({ASSEMBLE_CONTEXT}) USING (question_id)
"""
