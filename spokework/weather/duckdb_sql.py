"""DuckDB reference queries for the weather reports, joining the input tables without pre-aggregation."""

from spokework.history.duckdb_sql import LIVE_BY_VERSION, live_trips
from spokework.trips.duckdb_sql import TRIP_DISTANCES

_LOADED_OBSERVATIONS = """
SELECT loaded_at,
       try_cast(v ->> 'obsTime' AS TIMESTAMP) AS observation_time,
       v ->> 'station' AS station_id,
       v ->> 'name' AS city_name,
       v ->> 'country' AS country,
       try_cast(v ->> 'latitude' AS DOUBLE) AS city_lat,
       try_cast(v ->> 'longitude' AS DOUBLE) AS city_lon,
       v ->> 'weatherCondition' AS weather_conditions,
       try_cast(v ->> 'coco' AS INT) AS weather_conditions_code,
       try_cast(v ->> 'temp' AS DOUBLE) AS temp,
       try_cast(v ->> 'prcp' AS DOUBLE) AS rain,
       try_cast(v ->> 'tsun' AS DOUBLE) AS tsun,
       try_cast(v ->> 'wdir' AS DOUBLE) AS wind_dir,
       try_cast(v ->> 'wspd' AS DOUBLE) AS wind_speed,
       try_cast(v ->> 'dwpt' AS DOUBLE) AS dew_point,
       try_cast(v ->> 'rhum' AS DOUBLE) AS relative_humidity,
       try_cast(v ->> 'pres' AS DOUBLE) AS pressure
FROM (SELECT loaded_at, try_cast(v AS JSON) AS v FROM weather_json)
WHERE station_id = '72502'
"""

_HOURLY_OBSERVATIONS = f"""
SELECT *, date_trunc('hour', observation_time) AS weather_hour, weather_conditions AS conditions
FROM ({_LOADED_OBSERVATIONS})
"""

_HOUR_JOIN_CONDITION = "weather_hour = date_trunc('hour', starttime)"


def pair_counts_sql(trips_sql: str, weather_filter: str = "true") -> str:
    """Return SQL that counts trip-observation pairs and their distinct hours per condition."""
    return f"""
    SELECT conditions, count(*) AS num_trips, count(DISTINCT weather_hour) AS hours
    FROM ({trips_sql}) JOIN ({_HOURLY_OBSERVATIONS}) ON {_HOUR_JOIN_CONDITION}
    WHERE conditions IS NOT NULL AND {weather_filter}
    GROUP BY conditions
    """


WEATHER_OBSERVATIONS = f"SELECT * EXCLUDE (loaded_at) FROM ({_LOADED_OBSERVATIONS})"

WEATHER_MONTH = f"""
SELECT rank() OVER (ORDER BY observation_time DESC) AS recency,
       observation_time, weather_conditions, temp, rain, wind_speed
FROM ({_LOADED_OBSERVATIONS})
WHERE date_trunc('month', observation_time) = DATE '2019-03-01'
"""

TRIPS_BY_WEATHER = f"""
SELECT conditions, num_trips, (row_number() OVER (ORDER BY num_trips DESC, conditions))::INT AS rank
FROM ({pair_counts_sql("FROM trips")})
"""

TRIPS_WITH_WEATHER = f"""
SELECT starttime, bikeid, start_station_id, tripduration, observation_time, conditions, temp, rain
FROM trips LEFT JOIN ({_HOURLY_OBSERVATIONS}) ON {_HOUR_JOIN_CONDITION}
"""

WEATHER_RIDE_RATES = f"""
WITH known AS (FROM ({_HOURLY_OBSERVATIONS}) WHERE conditions IS NOT NULL AND weather_hour IS NOT NULL)
SELECT conditions, observations, num_trips, num_trips / observations AS trips_per_observation,
       avg_duration_mins, avg_distance_km
FROM (SELECT conditions, count(*) AS observations FROM known GROUP BY conditions)
JOIN (SELECT conditions, count(starttime) AS num_trips, avg(duration_mins) AS avg_duration_mins,
             avg(distance_km) AS avg_distance_km
      FROM known LEFT JOIN ({TRIP_DISTANCES}) ON {_HOUR_JOIN_CONDITION}
      GROUP BY conditions) USING (conditions)
"""

DURATION_PERCENTILES_BY_WEATHER = f"""
SELECT conditions, len(sorted) AS num_trips, sorted[ceil(0.5 * num_trips)::BIGINT] AS p50,
       sorted[ceil(0.9 * num_trips)::BIGINT] AS p90, sorted[ceil(0.99 * num_trips)::BIGINT] AS p99
FROM (SELECT conditions, list(tripduration ORDER BY tripduration) AS sorted
      FROM trips JOIN ({_HOURLY_OBSERVATIONS}) ON {_HOUR_JOIN_CONDITION}
      WHERE conditions IS NOT NULL AND tripduration IS NOT NULL
      GROUP BY conditions)
"""

REFRESH_SUMMARY_DELTA = f"""
SELECT conditions, coalesce(earlier.num_trips, 0) AS old_trips,
       coalesce(later.num_trips, 0) - old_trips AS delta, coalesce(later.num_trips, 0) AS num_trips
FROM ({pair_counts_sql(live_trips("changed_at < '2019-03-01'"), "loaded_at < '2019-03-01'")}) earlier
FULL JOIN ({pair_counts_sql(live_trips())}) later USING (conditions)
"""

SUMMARY_BY_VERSION = f"""
SELECT after_version AS version, conditions, count(*) AS num_trips
FROM ({LIVE_BY_VERSION}) JOIN ({_HOURLY_OBSERVATIONS}) ON {_HOUR_JOIN_CONDITION}
WHERE conditions IS NOT NULL
GROUP BY after_version, conditions
"""
