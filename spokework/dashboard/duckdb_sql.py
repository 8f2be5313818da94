"""DuckDB reference queries for the dashboard jobs, run against the input tables."""

from spokework.operators.table_prompt import ANALYST_PROMPT
from spokework.trips.duckdb_sql import HOURLY_TRIP_SUMMARY, STATION_MAP
from spokework.weather.duckdb_sql import TRIPS_BY_WEATHER

DASHBOARD_REFRESH = f"""
SELECT 'hourly' AS panel, strftime(start_hour, '%Y-%m-%d %H:00:00') AS item, num_trips,
       avg_duration_mins
FROM ({HOURLY_TRIP_SUMMARY})
UNION ALL BY NAME
SELECT 'weather' AS panel, conditions AS item, num_trips FROM ({TRIPS_BY_WEATHER})
UNION ALL BY NAME
SELECT 'stations' AS panel, start_station_name AS item, num_trips, lat, lon FROM ({STATION_MAP})
"""

TABLE_QUESTION = f"""
WITH hours AS (
    SELECT date_trunc('hour', starttime) AS start_hour, count(*) AS trips,
           sum(tripduration) AS seconds, 60 * count(tripduration) AS divisor
    FROM trips GROUP BY start_hour
), lines AS (
    SELECT start_hour, concat(
        strftime(start_hour, '%Y-%m-%d %H:00:00'), ',', trips, ',',
        (sign(seconds) * ((2000000 * abs(seconds) + divisor) // (2 * divisor)))::BIGINT * 0.000001
    ) AS line
    FROM hours
), whole AS (
    SELECT list_prepend('HOUR,NUM_TRIPS,AVG_DURATION_MINS',
                        list(line ORDER BY start_hour NULLS LAST)) AS lines
    FROM lines
)
SELECT 'Which hours are the busiest for bike trips?' AS question,
       length(array_to_string(lines, chr(10))) AS full_length,
       full_length > 15000 AS truncated,
       array_to_string(if(truncated, lines[:101] || ['... (data truncated)'], lines), chr(10))
           AS table_text,
       format('{ANALYST_PROMPT}', question, table_text) AS prompt,
       sha256(prompt) AS answer
FROM whole
"""
