"""Expected results of the calendar jobs, as DuckDB SQL over views named after the tables.

Jobs that process requests sequentially have no reference query; tests replay them in plain Python.
"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a d-M-yyyy string into a date, or NULL if it is invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')"
    return f"if({format_check} AND {expr} NOT LIKE '%0000', try_strptime({expr}, '%d-%m-%Y')::DATE, NULL)"


def parse_minutes_sql(expr: str) -> str:
    """Return SQL that parses an H:m string into minutes since midnight, or NULL if invalid."""
    hour, minute = (
        f"TRY_CAST(split_part({expr}, ':', {part}) AS INT)" for part in (1, 2)
    )
    format_check = f"regexp_full_match({expr}, '[0-9]{{1,2}}:[0-9]{{1,2}}')"
    return f"if({format_check} AND {hour} < 24 AND {minute} < 60, 60 * {hour} + {minute}, NULL)"


EVENTS_CTE = f"""typed AS (
    SELECT calendar_id, event_id, event_name, {parse_date_sql("event_date")} AS event_date,
           {parse_minutes_sql("from_time")} AS start_min, {parse_minutes_sql("to_time")} AS end_min,
           locations, locations[1].suburb AS suburb, description
    FROM calendar_events),
scheduled AS (FROM typed WHERE event_date IS NOT NULL AND start_min < end_min)"""

CREATIONS_CTE = f"""payloads AS (
    SELECT DISTINCT request_id, calendar_id, received_at, TRY_CAST(payload AS JSON) AS body
    FROM event_requests WHERE verb = 'POST'),
parsed AS (
    SELECT *, {parse_date_sql("(body->>'$.date')")} AS event_date,
           {parse_minutes_sql("(body->>'$.from')")} AS start_min,
           {parse_minutes_sql("(body->>'$.to')")} AS end_min
    FROM payloads),
creations AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT'
          OR list_bool_or([json_type(body, '$.' || name) <> 'VARCHAR'
                           FOR name IN ['name', 'date', 'from', 'to', 'description']])
          OR json_type(body, '$.location') <> 'ARRAY'
          OR list_bool_or([json_type(place) <> 'OBJECT'
                           OR json_type(place, '$.street') <> 'VARCHAR'
                           OR json_type(place, '$.suburb') <> 'VARCHAR'
                           OR json_type(place, '$.post_code') <> 'VARCHAR'
                           FOR place IN json_extract(body, '$.location[*]')]) THEN 'bad_type'
        WHEN event_date IS NULL THEN 'bad_date'
        WHEN start_min IS NULL OR end_min IS NULL THEN 'bad_time'
        WHEN start_min >= end_min THEN 'time_conflict'
        WHEN NOT list_has_all(['name', 'date', 'from', 'to', 'location', 'description'],
                              json_keys(body)) THEN 'unknown_property'
        END AS reject_reason
    FROM parsed)"""

_LISTINGS_CTE = """arguments AS (
    SELECT DISTINCT request_id, calendar_id,
           coalesce(list_args.sort_order, '+id') AS sort_order,
           coalesce(list_args.page, 1)::BIGINT AS page,
           coalesce(list_args.page_size, 10)::BIGINT AS page_size,
           coalesce(list_args.field_list, 'id,name') AS field_list,
           (SELECT count(*) FROM calendar_events AS e WHERE e.calendar_id = r.calendar_id) AS held
    FROM event_requests AS r WHERE verb = 'GET' AND event_id IS NULL),
listings AS (
    SELECT *, if(page_size >= 1, ceil(held / page_size)::BIGINT, NULL) AS max_page,
           CASE WHEN page_size < 1 THEN 'bad_size'
                WHEN page NOT BETWEEN 1 AND max_page THEN 'bad_page'
                WHEN NOT regexp_full_match(field_list || ',',
                     '((id|name|date|from|to|location|description),)+') THEN 'bad_filter'
                WHEN NOT regexp_full_match(sort_order || ',',
                     '([+-](id|name|date|from|to|location|description),)+') THEN 'bad_order'
                ELSE 'ok' END AS outcome
    FROM arguments)"""

EVENTS_BY_KEY = """
SELECT request_id, r.calendar_id, r.event_id, e.event_id IS NOT NULL AS is_found,
       event_name, event_date, from_time, to_time, description
FROM (SELECT DISTINCT request_id, calendar_id, event_id FROM event_requests
      WHERE verb = 'GET' AND event_id IS NOT NULL) AS r
LEFT JOIN calendar_events AS e ON e.calendar_id = r.calendar_id AND e.event_id = r.event_id
"""

CREATION_VALIDATION_RESULTS = f"""
WITH {CREATIONS_CTE}
SELECT request_id, reject_reason,
       if(reject_reason IS NULL, event_date, NULL) AS event_date,
       if(reject_reason IS NULL, start_min, NULL) AS start_min,
       if(reject_reason IS NULL, end_min, NULL) AS end_min
FROM creations
"""

SLOT_CONFLICTS = f"""
WITH {EVENTS_CTE}, {CREATIONS_CTE}
SELECT request_id, r.calendar_id, count(event_id) > 0 AS has_conflict,
       count(event_id) AS conflict_count, min(event_id) AS first_conflict_id
FROM creations AS r
LEFT JOIN scheduled AS e ON e.calendar_id = r.calendar_id AND e.event_date = r.event_date
                        AND e.start_min < r.end_min AND e.end_min > r.start_min
WHERE r.event_date IS NOT NULL AND r.start_min < r.end_min
GROUP BY ALL
"""

FREE_IDS = """
WITH wanted AS (
    SELECT calendar_id, count(DISTINCT request_id) AS needed
    FROM event_requests WHERE verb = 'POST' GROUP BY calendar_id),
held AS (SELECT calendar_id, count(*) AS events FROM calendar_events GROUP BY calendar_id),
candidates AS (
    SELECT calendar_id, needed, unnest(range(needed + coalesce(events, 0))) AS event_id
    FROM wanted LEFT JOIN held USING (calendar_id))
SELECT calendar_id, row_number() OVER (PARTITION BY calendar_id ORDER BY event_id) AS row_no,
       event_id AS free_id
FROM candidates ANTI JOIN calendar_events USING (calendar_id, event_id)
QUALIFY row_no <= needed
"""

FREE_SLOTS = f"""
WITH {EVENTS_CTE},
openings AS (
    SELECT calendar_id, event_date, 0 AS opens FROM scheduled
    UNION SELECT calendar_id, event_date, end_min FROM scheduled WHERE end_min < 1439)
SELECT calendar_id, event_date, opens AS start_min,
       coalesce(min(e.start_min) FILTER (e.start_min > opens), 1439) AS end_min
FROM openings JOIN scheduled AS e USING (calendar_id, event_date)
GROUP BY calendar_id, event_date, opens
HAVING NOT bool_or(e.start_min <= opens AND opens < e.end_min)
"""

DOUBLE_BOOKINGS = f"""
WITH {EVENTS_CTE}
SELECT calendar_id, a.event_id, b.event_id AS other_event_id, event_date,
       least(a.end_min, b.end_min) - greatest(a.start_min, b.start_min) AS overlap_minutes
FROM scheduled AS a JOIN scheduled AS b USING (calendar_id, event_date)
WHERE a.event_id < b.event_id AND a.start_min < b.end_min AND b.start_min < a.end_min
"""

LISTING_VALIDATION_RESULTS = f"""
WITH {_LISTINGS_CTE}
SELECT request_id, outcome, max_page,
       if(outcome = 'ok', printf('/events?order=%s&page=%d&size=%d&filter=%s',
                                 sort_order, page, page_size, field_list), NULL) AS self_href
FROM listings
"""

LISTED_EVENTS = f"""
WITH {EVENTS_CTE}, {_LISTINGS_CTE},
ranks AS (
    SELECT *, MAP {{
        'id': dense_rank() OVER (ORDER BY event_id),
        'name': if(event_name IS NULL, NULL, dense_rank() OVER (ORDER BY event_name)),
        'date': event_date - DATE '1970-01-01',
        'from': start_min,
        'to': end_min,
        'location': if(suburb IS NULL, NULL, dense_rank() OVER (ORDER BY suburb)),
        'description': if(description IS NULL, NULL, dense_rank() OVER (ORDER BY description))
        }} AS rank_by
    FROM typed),
sorted AS (
    SELECT *, string_split(field_list, ',') AS shown, row_number() OVER (
        PARTITION BY request_id
        ORDER BY [coalesce(if(item[1] = '+', 1, -1) * rank_by[item[2:]], 9223372036854775807)
                  FOR item IN string_split(sort_order, ',')], event_id
        ) - (page - 1) * page_size AS place
    FROM listings JOIN ranks USING (calendar_id)
    WHERE outcome = 'ok')
SELECT request_id, place::INT AS row_no,
       if('id' IN shown, event_id, NULL) AS event_id,
       if('name' IN shown, event_name, NULL) AS event_name,
       if('date' IN shown, event_date, NULL) AS event_date,
       if('from' IN shown, start_min, NULL) AS start_min,
       if('to' IN shown, end_min, NULL) AS end_min,
       if('location' IN shown, suburb, NULL) AS suburb,
       if('description' IN shown, description, NULL) AS description,
       if(page = max_page, 'nan', printf('/events?order=%s&page=%d&size=%d&filter=%s',
                                         sort_order, page + 1, page_size, field_list)) AS next_href
FROM sorted
WHERE place BETWEEN 1 AND page_size
"""

CALENDAR_PAGES = """
WITH numbered AS (
    SELECT calendar_id, event_id,
           (row_number() OVER (PARTITION BY calendar_id ORDER BY event_id) + 9) // 10 AS page_no,
           (count(*) OVER (PARTITION BY calendar_id) + 9) // 10 AS max_page
    FROM calendar_events)
SELECT calendar_id, page_no, max_page, list(event_id ORDER BY event_id) AS event_ids,
       printf('/events?order=+id&page=%d&size=10&filter=id,name', page_no) AS self_href,
       if(page_no = max_page, 'nan',
          printf('/events?order=+id&page=%d&size=10&filter=id,name', page_no + 1)) AS next_href
FROM numbered
GROUP BY calendar_id, page_no, max_page
"""

EARLIEST_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT * EXCLUDE (locations), row_number() OVER (
    ORDER BY event_date NULLS LAST, start_min NULLS LAST, calendar_id, event_id) AS row_no
FROM typed
QUALIFY row_no <= 10
"""

EVENTS_BY_DATE_AND_NAME = f"""
WITH {EVENTS_CTE}
SELECT calendar_id, event_id, event_date, event_name, row_number() OVER (
    ORDER BY event_date NULLS LAST, event_name DESC NULLS LAST, calendar_id, event_id) AS row_no
FROM typed
"""

ADJACENT_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT calendar_id, event_id,
       lag(calendar_id) OVER timeline AS previous_calendar_id,
       lag(event_id) OVER timeline AS previous_event_id,
       lead(calendar_id) OVER timeline AS next_calendar_id,
       lead(event_id) OVER timeline AS next_event_id
FROM scheduled
WINDOW timeline AS (ORDER BY event_date, start_min, calendar_id, event_id)
"""

EVENT_STATISTICS = f"""
WITH {EVENTS_CTE},
days AS (SELECT calendar_id, event_date, count(*) AS events FROM scheduled GROUP BY ALL)
SELECT calendar_id, sum(events)::BIGINT AS total,
       sum(if(event_date BETWEEN '2023-03-15' AND '2023-03-19', events, 0))::BIGINT
           AS total_current_week,
       sum(if(event_date BETWEEN '2023-03-01' AND '2023-03-31', events, 0))::BIGINT
           AS total_current_month,
       '{{' || string_agg(strftime(event_date, '"%d-%m-%Y":') || events, ',' ORDER BY event_date)
            || '}}' AS per_day
FROM days
GROUP BY calendar_id
"""

EVENTS_PER_DAY = f"""
WITH {EVENTS_CTE}
SELECT event_date, count(*) AS event_count, count(DISTINCT calendar_id) AS calendar_count,
       row_number() OVER (ORDER BY event_date) AS row_no
FROM scheduled
GROUP BY event_date
"""

DELETION_OUTCOMES = """
WITH deletions AS (
    SELECT DISTINCT request_id, calendar_id, event_id, received_at
    FROM event_requests WHERE verb = 'DELETE'),
judged AS (
    SELECT *,
           (SELECT count(*) FROM calendar_events AS e WHERE e.calendar_id = d.calendar_id) AS held,
           1 = row_number() OVER (PARTITION BY calendar_id, event_id
                                  ORDER BY received_at, request_id)
           AND EXISTS (FROM calendar_events AS e
                       WHERE e.calendar_id = d.calendar_id AND e.event_id = d.event_id) AS removes
    FROM deletions AS d)
SELECT request_id, calendar_id, event_id, if(removes, 'deleted', 'not_found') AS outcome,
       held - count(*) FILTER (removes) OVER (
           PARTITION BY calendar_id ORDER BY received_at, request_id) AS events_left
FROM judged
"""

STORED_CALENDAR = f"""
WITH {EVENTS_CTE}
SELECT calendar_id, event_id, event_name, event_date, start_min, end_min,
       strftime(event_date, '%d-%m-%Y') AS date_text,
       printf('%02d:%02d', start_min // 60, start_min % 60) AS from_text,
       printf('%02d:%02d', end_min // 60, end_min % 60) AS to_text,
       coalesce(len(locations), 0)::INT AS location_count, suburb, description
FROM scheduled
"""
