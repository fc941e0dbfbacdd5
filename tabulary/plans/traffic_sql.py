"""DuckDB reference queries for the air traffic jobs, run against views named after the tables."""

TRAFFIC_CTE = """traffic AS (
    SELECT * REPLACE (
        if(isnan(freight_in_tonnes), NULL, freight_in_tonnes) AS freight_in_tonnes,
        if(isnan(freight_out_tonnes), NULL, freight_out_tonnes) AS freight_out_tonnes,
        if(isnan(mail_in_tonnes), NULL, mail_in_tonnes) AS mail_in_tonnes,
        if(isnan(mail_out_tonnes), NULL, mail_out_tonnes) AS mail_out_tonnes)
    FROM route_traffic)"""

MISSING_BY_COLUMN = f"""
WITH {TRAFFIC_CTE}
SELECT column_name, missing_rows,
       100.0::DOUBLE * missing_rows / (SELECT nullif(count(*), 0) FROM traffic) AS missing_percent
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (loaded_at))) FROM traffic)
      ON COLUMNS(*) INTO NAME column_name VALUE missing_rows)
"""

FLOW_DIRECTION = f"""
WITH {TRAFFIC_CTE}
SELECT * EXCLUDE (loaded_at),
       CASE WHEN passengers_in < passengers_out THEN 'OUT'
            WHEN passengers_in > passengers_out THEN 'IN' ELSE 'SAME' END AS passenger_in_out,
       CASE WHEN freight_in_tonnes < freight_out_tonnes THEN 'OUT'
            WHEN freight_in_tonnes > freight_out_tonnes THEN 'IN' ELSE 'SAME' END AS freight_in_out,
       CASE WHEN mail_in_tonnes < mail_out_tonnes THEN 'OUT'
            WHEN mail_in_tonnes > mail_out_tonnes THEN 'IN' ELSE 'SAME' END AS mail_in_out
FROM traffic
"""

DIRECTION_COUNTS = f"""
SELECT home_port,
       count(*) FILTER (passenger_in_out = 'IN') AS passenger_in_count,
       count(*) FILTER (passenger_in_out = 'OUT') AS passenger_out_count,
       count(*) FILTER (freight_in_out = 'IN') AS freight_in_count,
       count(*) FILTER (freight_in_out = 'OUT') AS freight_out_count,
       count(*) FILTER (mail_in_out = 'IN') AS mail_in_count,
       count(*) FILTER (mail_in_out = 'OUT') AS mail_out_count,
       row_number() OVER (ORDER BY passenger_in_count DESC, home_port) AS row_no
FROM ({FLOW_DIRECTION})
WHERE home_port IS NOT NULL
  AND (passenger_in_out, freight_in_out, mail_in_out) <> ('SAME', 'SAME', 'SAME')
GROUP BY home_port
"""

UNROUNDED_PERIOD_AVERAGE = f"""
WITH {TRAFFIC_CTE}, months AS (SELECT count(DISTINCT report_month) AS month_count FROM traffic)
SELECT country, month_count,
       coalesce(sum(passengers_in), 0) / nullif(month_count, 0) AS passengers_in_average,
       coalesce(sum(passengers_out), 0) / nullif(month_count, 0) AS passengers_out_average,
       coalesce(sum(freight_in_tonnes), 0) / nullif(month_count, 0) AS freight_in_average,
       coalesce(sum(freight_out_tonnes), 0) / nullif(month_count, 0) AS freight_out_average,
       coalesce(sum(mail_in_tonnes), 0) / nullif(month_count, 0) AS mail_in_average,
       coalesce(sum(mail_out_tonnes), 0) / nullif(month_count, 0) AS mail_out_average,
       row_number() OVER (ORDER BY coalesce(sum(passengers_in), 0), country) AS row_no
FROM (SELECT *, (FROM months) AS month_count FROM traffic)
WHERE country IS NOT NULL
GROUP BY country, month_count
"""

PERIOD_AVERAGE = f"""
SELECT country, round_even(COLUMNS('_average$') * 100, 0) / 100, row_no
FROM ({UNROUNDED_PERIOD_AVERAGE})
"""

TOP_OUTBOUND_COUNTRIES = """
SELECT country, count(home_port) AS unique_foreign_port_count,
       row_number() OVER (ORDER BY unique_foreign_port_count DESC, country) AS row_no
FROM (SELECT DISTINCT country, home_port, report_month FROM route_traffic WHERE passengers_out > 0)
WHERE country IS NOT NULL
GROUP BY country
QUALIFY row_no <= 5
"""

ORIENTED_SERVICES = """
SELECT * EXCLUDE (loaded_at),
       if(in_out = 'O', home_city, international_city) AS source_city,
       if(in_out = 'O', international_city, home_city) AS destination_city
FROM airline_seats
"""

_SERVICES_CTE = f"""services AS (
    FROM ({ORIENTED_SERVICES})
    WHERE airline IS NOT NULL AND source_city IS NOT NULL AND destination_city IS NOT NULL
      AND report_year IS NOT NULL)"""

SERVICES_BY_YEAR = f"""
WITH {_SERVICES_CTE},
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT report_year) FROM services)) AS report_year
    FROM (SELECT DISTINCT airline, source_city, destination_city FROM services))
SELECT airline, source_city, destination_city, report_year, count(route) AS route_count
FROM cells LEFT JOIN services USING (airline, source_city, destination_city, report_year)
GROUP BY ALL
"""

ROUTE_SERVICE_TREND = f"""
WITH {_SERVICES_CTE},
yearly AS (
    SELECT airline, source_city, destination_city, report_year, count(*) AS flown
    FROM services WHERE route IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT source_city, destination_city, report_year,
           coalesce(this_year.flown, 0) AS now, coalesce(last_year.flown, 0) AS earlier
    FROM yearly AS this_year
    FULL JOIN (SELECT * REPLACE (report_year + 1 AS report_year) FROM yearly) AS last_year
        USING (airline, source_city, destination_city, report_year))
SELECT source_city, destination_city, report_year,
       sum(now)::BIGINT AS services, sum(earlier)::BIGINT AS previous_services,
       count(*) FILTER (now > 0) AS airlines,
       count(*) FILTER (now > earlier) AS growing_airlines,
       count(*) FILTER (now < earlier) AS declining_airlines
FROM compared
WHERE report_year <= (SELECT max(report_year) FROM yearly)
GROUP BY ALL
"""

AIRLINE_SERVICE_DISTRIBUTION = """
WITH counts AS (
    SELECT airline, report_year, port_region, count(*) AS services
    FROM airline_seats
    WHERE airline IS NOT NULL AND port_region IS NOT NULL AND route IS NOT NULL
      AND report_year IS NOT NULL
    GROUP BY ALL)
SELECT c.*,
       c.services / sum(c.services) OVER (PARTITION BY c.airline, c.report_year) AS service_share,
       c.services - coalesce(earlier.services, 0) AS services_change
FROM counts AS c
LEFT JOIN counts AS earlier ON earlier.airline = c.airline AND earlier.port_region = c.port_region
                           AND earlier.report_year = c.report_year - 1
"""

DISTINCT_SEAT_REPORTS = """
SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM airline_seats GROUP BY ALL
"""

SERVICES_WITH_TRAFFIC = """
SELECT t.report_year, t.report_month, home_port, foreign_port, country, passengers_in,
       passengers_out, in_out, airline, route, port_region, max_seats
FROM route_traffic AS t
JOIN airline_seats AS s ON t.report_year IS NOT DISTINCT FROM s.report_year
                       AND t.report_month IS NOT DISTINCT FROM s.report_month
                       AND home_port IS NOT DISTINCT FROM home_city
                       AND foreign_port IS NOT DISTINCT FROM international_city
                       AND country IS NOT DISTINCT FROM port_country
"""

COUNTRY_YEAR_TOTALS = """
WITH passengers AS (
    SELECT country, report_year, coalesce(sum(passengers_in), 0)::BIGINT AS passengers_in,
           coalesce(sum(passengers_out), 0)::BIGINT AS passengers_out
    FROM route_traffic GROUP BY ALL),
inbound AS (
    SELECT port_country AS country, report_year, coalesce(sum(max_seats), 0)::BIGINT AS seats_in
    FROM airline_seats WHERE in_out IS DISTINCT FROM 'O' GROUP BY ALL),
outbound AS (
    SELECT port_country AS country, report_year, coalesce(sum(max_seats), 0)::BIGINT AS seats_out
    FROM airline_seats WHERE in_out = 'O' GROUP BY ALL)
FROM passengers
FULL JOIN inbound USING (country, report_year)
FULL JOIN outbound USING (country, report_year)
WHERE country IS NOT NULL AND report_year IS NOT NULL
"""

UNMATCHED_ROUTE_MONTHS = """
FROM (
    SELECT report_year, report_month, home_port, foreign_port, country, 'traffic' AS found_in,
           count(*) AS row_count,
           sum(coalesce(passengers_in, 0) + coalesce(passengers_out, 0))::BIGINT AS lost_amount
    FROM route_traffic GROUP BY ALL
    UNION ALL
    SELECT report_year, report_month, home_city, international_city, port_country, 'seats',
           count(*), sum(coalesce(max_seats, 0))::BIGINT
    FROM airline_seats GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY report_year, report_month, home_port, foreign_port, country) = 1
"""

ROUTE_MONTH_UTILISATION = f"""
SELECT report_year, report_month, home_port, foreign_port, port_region, passengers_in,
       passengers_out, in_out, count(*) AS pair_count, avg(max_seats) AS mean_seats,
       any_value(carried) / nullif(avg(max_seats), 0) AS seat_utilisation,
       any_value(carried) / nullif(sum(max_seats), 0) AS market_utilisation
FROM (SELECT *, if(in_out = 'O', passengers_out, passengers_in) AS carried
      FROM ({SERVICES_WITH_TRAFFIC}))
WHERE COLUMNS(* EXCLUDE (country, airline, route, max_seats)) IS NOT NULL
GROUP BY ALL
"""

MONTHLY_UTILISATION = f"""
SELECT report_year, report_month, port_region, in_out, count(*) AS group_count,
       avg(seat_utilisation) AS seat_utilisation
FROM ({ROUTE_MONTH_UTILISATION}) GROUP BY ALL
"""

YEARLY_UTILISATION = f"""
SELECT report_year, port_region, in_out, avg(seat_utilisation) AS seat_utilisation
FROM ({MONTHLY_UTILISATION}) GROUP BY ALL
"""

CURRENT_TRAFFIC = f"""
WITH {TRAFFIC_CTE}
FROM traffic
WHERE report_year IS NOT NULL AND report_month IS NOT NULL AND home_port IS NOT NULL
  AND foreign_port IS NOT NULL AND country IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY report_year, report_month, home_port, foreign_port, country
    ORDER BY loaded_at DESC, passengers_in DESC NULLS LAST, passengers_out DESC NULLS LAST,
             freight_in_tonnes DESC NULLS LAST, freight_out_tonnes DESC NULLS LAST,
             mail_in_tonnes DESC NULLS LAST, mail_out_tonnes DESC NULLS LAST)
"""
