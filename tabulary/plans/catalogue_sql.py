"""Expected results of the catalogue jobs, as DuckDB SQL over views named after the tables."""

_TEXT_COLUMNS = "COLUMNS(* EXCLUDE (identifier))"

BOOKS_WITHOUT_MARKERS = f"""
SELECT identifier,
       CASE WHEN {_TEXT_COLUMNS} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')
            THEN {_TEXT_COLUMNS} END
FROM books
"""

_CLEANED_CTE = f"""cleaned AS (
    SELECT * REPLACE (
        CASE WHEN contains(place_of_publication, 'London') THEN 'London'
             ELSE replace(place_of_publication, '-', ' ') END AS place_of_publication,
        CASE WHEN regexp_matches(date_of_publication, '^[0-9]{{4}}')
             THEN left(date_of_publication, 4)::INT ELSE 0 END AS date_of_publication)
    FROM ({BOOKS_WITHOUT_MARKERS}))"""

MISSING_BY_COLUMN = f"""
SELECT column_name, missing_rows,
       100.0::DOUBLE * missing_rows / (SELECT nullif(count(*), 0) FROM books) AS missing_percent,
       column_name IN ('edition_statement', 'contributors', 'corporate_author',
                       'corporate_contributors', 'former_owner', 'engraver', 'issuance_type',
                       'shelfmarks') AS dropped
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({BOOKS_WITHOUT_MARKERS}))
      ON COLUMNS(*) INTO NAME column_name VALUE missing_rows)
"""

CLEAN_PLACES_AND_YEARS = f"""
WITH {_CLEANED_CTE}
SELECT identifier, place_of_publication, date_of_publication FROM cleaned
"""

LONDON_PUBLICATIONS_AFTER_1866 = f"""
WITH {_CLEANED_CTE}
SELECT * FROM cleaned WHERE place_of_publication = 'London' AND date_of_publication > 1866
"""

LATER_BOOKS_OUTSIDE_LONDON = f"""
WITH {_CLEANED_CTE}
SELECT identifier, title, place_of_publication, date_of_publication
FROM cleaned WHERE place_of_publication <> 'London' AND date_of_publication > 1866
"""

PUBLICATIONS_BY_COUNTRY = f"""
WITH {_CLEANED_CTE}
SELECT country, count(*) AS publications
FROM cleaned JOIN book_cities ON place_of_publication IS NOT DISTINCT FROM city
WHERE country IS NOT NULL
GROUP BY country
"""

BOOKS_WITH_CITIES = f"""
WITH {_CLEANED_CTE}
SELECT identifier, place_of_publication, city, country, found IS NOT NULL AS is_matched
FROM cleaned
LEFT JOIN (SELECT *, 1 AS found FROM book_cities) ON place_of_publication IS NOT DISTINCT FROM city
"""

UNMATCHED_PLACES = f"""
WITH {_CLEANED_CTE}
SELECT place_of_publication AS place, count(*) AS book_count,
       min(date_of_publication) FILTER (date_of_publication > 0) AS first_year,
       max(date_of_publication) FILTER (date_of_publication > 0) AS last_year
FROM cleaned
WHERE place_of_publication IS NOT NULL
  AND NOT EXISTS (FROM book_cities WHERE city = place_of_publication AND country IS NOT NULL)
GROUP BY place
"""

COLUMN_VALUE_PROFILE = f"""
WITH counts AS (
    SELECT column_name, text, count(text) AS holders
    FROM books UNPIVOT INCLUDE NULLS (text FOR column_name IN ({_TEXT_COLUMNS}))
    GROUP BY ALL)
SELECT column_name, count(text) AS distinct_values,
       first(text ORDER BY holders DESC, text) AS top_value, max(holders) AS top_count,
       max(holders) / (SELECT count(*) FROM books) AS dominant_share
FROM counts
GROUP BY column_name
"""

FIRST_BOOKS = f"""
SELECT identifier, left({_TEXT_COLUMNS}, 20), count(*) OVER () AS total_rows
FROM books ORDER BY identifier LIMIT 5
"""
