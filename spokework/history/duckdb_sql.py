"""DuckDB reference queries for the history jobs, recomputing every snapshot from the input tables."""

from spokework.schemas import TRIPS_SCHEMA

_VALUE_COLUMNS = ", ".join(TRIPS_SCHEMA)
_TEN_MINUTES_AGO = (
    "changed_at <= (SELECT max(changed_at) FROM trip_changes) - INTERVAL 600 SECOND"
)
_BEFORE_MARCH = "changed_at < '2019-03-01'"


def _latest_changes(condition: str) -> str:
    return f"""
    SELECT * FROM trip_changes WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY version DESC) = 1
    """


def live_trips(condition: str = "true") -> str:
    """Return SQL for the live trips after applying the changes that match ``condition``."""
    return f"SELECT trip_id, version, {_VALUE_COLUMNS} FROM ({_latest_changes(condition)}) WHERE op <> 'D'"


LIVE_BY_VERSION = """
SELECT * FROM (
    SELECT *
    FROM (SELECT DISTINCT version AS after_version FROM trip_changes)
    JOIN trip_changes ON version <= after_version
    QUALIFY row_number() OVER (PARTITION BY after_version, trip_id ORDER BY version DESC) = 1
) WHERE op <> 'D'
"""

LATEST_UPDATE_STATEMENT = """
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY start_time DESC, query_id DESC) n
    FROM statement_log
), updates AS (
    FROM ordered WHERE n <= 5 AND query_text LIKE 'update%'
    QUALIFY n = min(n) OVER (PARTITION BY session_id)
)
SELECT session_id, query_id, start_time
FROM (SELECT DISTINCT session_id FROM statement_log) LEFT JOIN updates USING (session_id)
"""

VERSION_HISTORY = f"""
SELECT version, statement_id, changed_at, query_text, inserts, updates, deletes,
       coalesce(live, 0) AS live_trips
FROM (SELECT version, min(statement_id) AS statement_id, min(changed_at) AS changed_at,
             count(DISTINCT trip_id) FILTER (op = 'I') AS inserts,
             count(DISTINCT trip_id) FILTER (op = 'U') AS updates,
             count(DISTINCT trip_id) FILTER (op = 'D') AS deletes
      FROM trip_changes GROUP BY version)
LEFT JOIN statement_log ON query_id = statement_id
LEFT JOIN (SELECT after_version, count(*) AS live FROM ({LIVE_BY_VERSION}) GROUP BY after_version)
    ON after_version = version
"""

MERGE_TRIP_CHANGES = live_trips()

RESTORE_BEFORE_STATEMENT = f"""
WITH target AS (
    SELECT query_id AS undone_statement, min(version) AS undone_version
    FROM statement_log JOIN trip_changes ON statement_id = query_id
    WHERE query_text LIKE 'update%'
    GROUP BY query_id, start_time ORDER BY start_time DESC, query_id DESC LIMIT 1
)
SELECT trip_id, version, (SELECT undone_statement FROM target) AS undone_statement, {_VALUE_COLUMNS}
FROM ({live_trips("version < (SELECT undone_version FROM target)")})
"""

RESTORE_AT_OFFSET = live_trips(_TEN_MINUTES_AGO)

COMPENSATING_CHANGES = f"""
WITH wanted AS (SELECT trip_id, {_VALUE_COLUMNS} FROM ({RESTORE_AT_OFFSET})),
     present AS (SELECT trip_id, {_VALUE_COLUMNS} FROM ({MERGE_TRIP_CHANGES}))
SELECT trip_id, (SELECT max(version) + 1 FROM trip_changes) AS version, op, {_VALUE_COLUMNS}
FROM (
    SELECT *, if(trip_id IN (SELECT trip_id FROM present), 'U', 'I') AS op
    FROM (FROM wanted EXCEPT FROM present)
    UNION ALL BY NAME
    SELECT trip_id, 'D' AS op FROM present ANTI JOIN wanted USING (trip_id)
)
"""

RECOVER_DROPPED = f"""
WITH last_drop AS (
    SELECT max(version) AS drop_version
    FROM (FROM ({VERSION_HISTORY})
          QUALIFY live_trips = 0 AND lag(live_trips) OVER (ORDER BY version) > 0)
)
SELECT trip_id, (FROM last_drop) AS drop_version, {_VALUE_COLUMNS}
FROM ({live_trips("version < (FROM last_drop)")})
"""

BRANCH_OVERLAY = f"""
WITH edits AS ({_latest_changes("date_trunc('month', changed_at) = DATE '2019-03-01'")})
SELECT trip_id, 'edit' AS origin, {_VALUE_COLUMNS} FROM edits WHERE op <> 'D'
UNION ALL
SELECT trip_id, 'base', {_VALUE_COLUMNS} FROM ({live_trips(_BEFORE_MARCH)})
WHERE trip_id NOT IN (SELECT trip_id FROM edits)
"""

CHANGE_FEED = f"""
WITH earlier AS (SELECT {_VALUE_COLUMNS} FROM ({live_trips(_BEFORE_MARCH)})),
     later AS (SELECT {_VALUE_COLUMNS} FROM ({live_trips("changed_at < '2019-05-01'")}))
SELECT *, count(*) AS weight FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
UNION ALL
SELECT *, -count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
"""
