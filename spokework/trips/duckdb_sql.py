"""DuckDB reference queries over the input tables, used by the tests to verify the trip reports."""

TRIP_DISTANCES = """
SELECT *,
       date_trunc('hour', starttime) AS start_hour,
       tripduration / 60 AS duration_mins,
       2 * 6371 * asin(sqrt(
           sin(radians(end_station_latitude - start_station_latitude) / 2) ** 2
           + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
             * sin(radians(end_station_longitude - start_station_longitude) / 2) ** 2
       )) AS distance_km
FROM trips
"""

HOURLY_TRIP_STATS = f"""
SELECT start_hour, count(*) AS num_trips, avg(tripduration) / 60 AS avg_duration_mins,
       avg(distance_km) AS avg_distance_km
FROM ({TRIP_DISTANCES})
GROUP BY start_hour
"""

HOURLY_TRIP_SUMMARY = f"SELECT * EXCLUDE (avg_distance_km) FROM ({HOURLY_TRIP_STATS})"

MONTHLY_TRIP_COUNTS = """
SELECT *, (row_number() OVER (ORDER BY num_trips DESC, start_month NULLS LAST))::INT AS rank
FROM (SELECT date_trunc('month', starttime)::DATE AS start_month, count(*) AS num_trips
      FROM trips GROUP BY start_month)
"""

STATION_CENTROIDS = """
SELECT start_station_name, count(*) AS num_trips,
       avg(start_station_latitude) AS lat, avg(start_station_longitude) AS lon
FROM trips
GROUP BY start_station_name
"""

RIDES_BY_STATION = (
    "SELECT start_station_name AS station, count(*) AS rides FROM trips GROUP BY ALL"
)

_RANKED_STATIONS = f"""
SELECT (row_number() OVER (ORDER BY num_trips DESC, start_station_name NULLS LAST))::INT AS rank, *
FROM ({STATION_CENTROIDS})
"""

TOP_STATIONS = f"""
SELECT rank, start_station_name AS station, num_trips AS rides
FROM ({_RANKED_STATIONS}) WHERE rank <= 20
"""

STATION_MAP = f"""
SELECT * FROM ({_RANKED_STATIONS}) WHERE rank <= 100 AND lat IS NOT NULL AND lon IS NOT NULL
"""

COUNT_ROWS = "SELECT count(*) AS num_trips FROM trips"

TRIPS_IN_MONTH = (
    "SELECT * FROM trips WHERE date_trunc('month', starttime) = DATE '2019-03-01'"
)

BOUND_STATION_QUERY = """
SELECT start_station_name, count(*) AS rides,
       '''' || replace(start_station_name, '''', '''''') || '''' AS name_literal
FROM trips
WHERE contains(start_station_name, '''s') AND usertype = 'Subscriber'
  AND starttime >= TIMESTAMP '2019-03-01'
GROUP BY start_station_name
"""
