"""Input table schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

TRIPS_SCHEMA = {
    "tripduration": "int",
    "starttime": "timestamp_ntz",
    "stoptime": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "start_station_latitude": "double",
    "start_station_longitude": "double",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "end_station_latitude": "double",
    "end_station_longitude": "double",
    "bikeid": "bigint",
    "membership_type": "string",
    "usertype": "string",
    "birth_year": "int",
    "gender": "int",
}

REVIEWS_SCHEMA = {
    "review_id": "bigint",
    "user_id": "bigint",
    "rating": "int",
    "review_title": "string",
    "review_text": "string",
    "review_date": "date",
}

INPUT_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trip_changes": {
        "trip_id": "bigint",
        "version": "bigint",
        "op": "string",
        "statement_id": "string",
        "changed_at": "timestamp_ntz",
        **TRIPS_SCHEMA,
    },
    "statement_log": {
        "query_id": "string",
        "session_id": "bigint",
        "query_text": "string",
        "start_time": "timestamp_ntz",
    },
    "stage_files": {
        "file_path": "string",
        "stage_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
    "weather_json": {"v": "string", "loaded_at": "timestamp_ntz"},
    "reviews": {**REVIEWS_SCHEMA, "staff_category": "string"},
    "review_terms": {
        "term": "string",
        "kind": "string",
        "topic": "string",
        "weight": "double",
    },
    "translations": {
        "source_text": "string",
        "src": "string",
        "dst": "string",
        "target_text": "string",
        "updated_at": "timestamp_ntz",
    },
    "terms_files": {
        "doc_id": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "terms_pages": {
        "doc_id": "string",
        "file_name": "string",
        "page_index": "int",
        "page_md": "string",
        "page_count": "int",
        "loaded_at": "timestamp_ntz",
    },
    "terms_chunks": {
        "doc_id": "string",
        "file_name": "string",
        "page_index": "int",
        "chunk_index": "int",
        "chunk_text": "string",
        "chunk_char_len": "int",
        "loaded_at": "timestamp_ntz",
        "keyword": "string",
        "embedding": "array<float>",
    },
    "questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "question": "string",
        "page_filter": "int",
        "embedding": "array<float>",
    },
}

# Column definition for a timestamp that defaults to the load time.
LOAD_TIMESTAMP_COLUMN = {"loaded_at": "timestamp_ntz DEFAULT localtimestamp()"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Return the schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
