"""Expected results of the enrichment jobs, as DuckDB SQL over views named after the tables."""

from tabulary.plans.calendar_sql import EVENTS_CTE


def _json_integer_sql(path: str) -> str:
    is_integer = f"json_type(step, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, TRY_CAST(step->>'{path}' AS INT), NULL)"


def _json_coordinate_sql(path: str) -> str:
    is_number = f"json_type(vertex, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, (vertex->>'{path}')::DOUBLE, NULL)"


_NUMBER_PATTERN = r" *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *"

GAZETTEER_CTE = f"""located AS (
    SELECT *, TRY_CAST(regexp_extract(geo_point, '^{_NUMBER_PATTERN},{_NUMBER_PATTERN}$', 1) AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(geo_point, '^{_NUMBER_PATTERN},{_NUMBER_PATTERN}$', 2) AS DOUBLE) AS lon
    FROM suburbs),
gazetteer AS (
    SELECT suburb_name AS suburb, suburb_no, lat, lon FROM located
    QUALIFY suburb_no = min(suburb_no) OVER (PARTITION BY suburb_name))"""

HOLIDAYS_CTE = """feeds AS (
    SELECT feed_no, json_extract(TRY_CAST(payload AS JSON), '$[*]') AS entries FROM holiday_feeds),
holidays AS (
    SELECT feed_no, entry_no::INT AS entry_no,
           if(regexp_full_match(entry->>'$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
              TRY_CAST(entry->>'$.date' AS DATE), NULL) AS holiday_date,
           entry->>'$.localName' AS local_name
    FROM (SELECT feed_no, unnest(range(len(entries))) AS entry_no, unnest(entries) AS entry
          FROM feeds)),
first_holidays AS (
    SELECT holiday_date AS event_date, first(local_name ORDER BY feed_no, entry_no) AS local_name
    FROM holidays GROUP BY holiday_date)"""

FORECASTS_CTE = f"""documents AS (
    SELECT *, json_extract(TRY_CAST(payload AS JSON), '$.dataseries[*]') AS series
    FROM (SELECT DISTINCT * FROM forecast_docs)),
newest AS (
    FROM documents
    QUALIFY 1 = row_number() OVER (PARTITION BY product, lat, lon
                                   ORDER BY fetched_at DESC, fetch_id DESC)),
steps AS (
    SELECT product, fetch_id, unnest(range(len(series)))::INT AS step_no, lat, lon,
           unnest(series) AS step
    FROM documents),
hourly AS (
    SELECT fetch_id, step_no, lat, lon, {_json_integer_sql("$.timepoint")} AS timepoint,
           step->>'$.weather' AS weather, step->>'$.rh2m' AS humidity,
           {_json_integer_sql("$.temp2m")} AS temperature
    FROM steps WHERE product = 'hourly'),
daily AS (
    SELECT fetch_id, step_no, lat, lon, step->>'$.weather' AS weather,
           {_json_integer_sql("$.temp2m.max")} AS temp_max, {_json_integer_sql("$.temp2m.min")} AS temp_min
    FROM steps WHERE product = 'daily')"""

EVENT_HOLIDAYS = f"""
WITH {EVENTS_CTE}, {HOLIDAYS_CTE}
SELECT calendar_id, event_id, event_date, isodow(event_date) >= 6 AS weekend,
       coalesce(local_name, '-') AS holiday
FROM scheduled LEFT JOIN first_holidays USING (event_date)
"""

BOUNDARY_VERTICES = f"""
WITH shapes AS (
    SELECT suburb_no, TRY_CAST(geo_shape AS JSON) AS shape
    FROM suburbs WHERE COLUMNS(*) IS NOT NULL),
rings AS (
    SELECT suburb_no, CASE shape->>'$.type'
        WHEN 'Polygon' THEN json_extract(shape, '$.coordinates[0][*]')
        WHEN 'MultiPolygon' THEN json_extract(shape, '$.coordinates[0][0][*]') END AS ring
    FROM shapes)
SELECT suburb_no, vertex_no::INT AS vertex_no,
       {_json_coordinate_sql("$[0]")} AS lon, {_json_coordinate_sql("$[1]")} AS lat
FROM (SELECT suburb_no, unnest(range(len(ring))) AS vertex_no, unnest(ring) AS vertex FROM rings)
"""

EVENT_POINTS = f"""
WITH {EVENTS_CTE}, {GAZETTEER_CTE}
SELECT calendar_id, event_id, suburb, suburb_no, lat, lon
FROM typed LEFT JOIN gazetteer USING (suburb)
"""

HOURLY_STEPS = f"WITH {FORECASTS_CTE} FROM hourly"

DAILY_STEPS = f"WITH {FORECASTS_CTE} FROM daily"

NEXT_FORECAST_STEPS = f"""
WITH {EVENTS_CTE}, {GAZETTEER_CTE}, {FORECASTS_CTE},
upcoming AS (
    SELECT calendar_id, event_id, (event_date - DATE '2023-03-15')::INT AS days_ahead,
           24 * days_ahead + start_min // 60 AS hour_offset, fetch_id
    FROM scheduled
    LEFT JOIN gazetteer USING (suburb)
    LEFT JOIN (FROM newest WHERE product = 'hourly') USING (lat, lon)
    WHERE days_ahead BETWEEN 0 AND 7)
SELECT upcoming.*, timepoint, coalesce(weather, '-') AS weather,
       coalesce(humidity, '-') AS humidity, coalesce(temperature::VARCHAR, '-') AS temperature
FROM upcoming LEFT JOIN hourly ON hourly.fetch_id = upcoming.fetch_id AND timepoint > hour_offset
QUALIFY 1 = row_number() OVER (PARTITION BY calendar_id, event_id ORDER BY step_no)
"""

CITY_FORECASTS = f"""
WITH {FORECASTS_CTE},
days AS (SELECT *, lng AS lon, unnest(range(7))::INT AS step_no FROM city_populations)
SELECT city_no, DATE '2023-03-15' + step_no AS forecast_date, city, weather, temp_max, temp_min
FROM days
LEFT JOIN (FROM newest WHERE product = 'daily') USING (lat, lon)
LEFT JOIN daily USING (fetch_id, step_no)
"""

LARGEST_CITIES_WEATHER = f"""
WITH largest AS (
    SELECT *, row_number() OVER (ORDER BY population DESC NULLS LAST, city_no)::INT AS row_no
    FROM city_populations QUALIFY row_no <= 10)
SELECT city_no, row_no, largest.city, lat, lng, weather, temp_max, temp_min,
       largest.city || chr(10) || weather || chr(10) || 'temp_max: ' || temp_max
                    || chr(10) || 'temp_min: ' || temp_min AS label
FROM largest JOIN ({CITY_FORECASTS}) USING (city_no)
WHERE forecast_date = '2023-03-17'
"""

ENRICHED_EVENTS = f"""
WITH {EVENTS_CTE}, {HOLIDAYS_CTE}
SELECT calendar_id, event_id, event_date, isodow(event_date) >= 6 AS weekend,
       coalesce(local_name, '-') AS holiday, coalesce(weather, '-') AS weather,
       coalesce(humidity, '-') AS humidity, coalesce(temperature, '-') AS temperature,
       '/events/' || event_id AS self_href,
       coalesce('/events/' || lag(event_id) OVER timeline, 'nan') AS previous_href,
       coalesce('/events/' || lead(event_id) OVER timeline, 'nan') AS next_href
FROM scheduled
LEFT JOIN first_holidays USING (event_date)
LEFT JOIN ({NEXT_FORECAST_STEPS}) USING (calendar_id, event_id)
WINDOW timeline AS (PARTITION BY calendar_id ORDER BY event_date, start_min, event_id)
"""

EVENT_OUTLOOK = f"""
WITH {EVENTS_CTE}
SELECT event_date, weather, weekend, holiday, count(*) AS event_count,
       count(DISTINCT calendar_id) AS calendar_count,
       sum(end_min - start_min)::BIGINT AS booked_minutes
FROM scheduled JOIN ({ENRICHED_EVENTS}) USING (calendar_id, event_id, event_date)
WHERE event_date BETWEEN '2023-03-15' AND '2023-03-22'
GROUP BY ALL
"""
