"""DuckDB reference queries for the feature jobs, run against views named after the tables.

Fitted models and k-NN searches have no reference query; tests verify them against NumPy.
"""


def _ordinal_encode_sql(name: str) -> str:
    categories = f"(SELECT list(DISTINCT {name} ORDER BY {name}) FROM train WHERE {name} IS NOT NULL)"
    code = f"coalesce(list_position({categories}, {name}) - 1, len({categories}), 0)"
    return f"if({name} IS NULL, 0, {code})::DOUBLE AS {name}"


ENCODED_SITES = f"""
WITH train AS (FROM atm_records WHERE source_file = 'train')
SELECT row_id, source_file,
       coalesce(shops_around, 0) AS shops_around, {_ordinal_encode_sql("zone_code")},
       coalesce(rival_atms, 0) AS rival_atms, coalesce(houses_nearby, 0) AS houses_nearby,
       {_ordinal_encode_sql("placement")}, {_ordinal_encode_sql("machine_type")},
       {_ordinal_encode_sql("service_tier")}, {_ordinal_encode_sql("appearance")},
       coalesce(has_camera, 0) AS has_camera, coalesce(age_years, 0) AS age_years,
       {_ordinal_encode_sql("attached_to")}, coalesce(average_wait_time, 0) AS average_wait_time,
       {_ordinal_encode_sql("day_type")}, coalesce(rating, 0) AS rating,
       coalesce(if(isnan(revenue), NULL, revenue), 0) AS revenue
FROM atm_records
"""

_TRAINING_CELLS_CTE = f"""cells AS (
    UNPIVOT (FROM ({ENCODED_SITES}) WHERE source_file = 'train')
    ON COLUMNS(* EXCLUDE (row_id, source_file, rating, revenue)) INTO NAME feature VALUE number)"""

NEAR_CONSTANT_FEATURES = f"""
WITH {_TRAINING_CELLS_CTE}
SELECT feature, max(holders) AS top_count, max(holders) / sum(holders) AS dominant_share,
       10 * max(holders) > 9 * sum(holders) AS dropped
FROM (SELECT feature, count(*) AS holders FROM cells GROUP BY feature, number)
GROUP BY feature
"""

FEATURE_SCORES = f"""
WITH {_TRAINING_CELLS_CTE},
classes AS (
    SELECT feature, sum(number) AS observed, min(number) AS lowest,
           sum(sum(number)) OVER features * count(*) / sum(count(*)) OVER features AS expected
    FROM cells
    WHERE feature IN (SELECT feature FROM ({NEAR_CONSTANT_FEATURES}) WHERE NOT dropped)
    GROUP BY feature, rating
    WINDOW features AS (PARTITION BY feature)),
scores AS (
    SELECT feature, if(min(lowest) >= 0 AND sum(observed) > 0,
                       sum((observed - expected) ** 2 / expected), NULL) AS score
    FROM classes GROUP BY feature)
SELECT feature, score,
       row_number() OVER (ORDER BY score DESC NULLS LAST, list_position(
           ['shops_around', 'zone_code', 'rival_atms', 'houses_nearby', 'placement',
            'machine_type', 'service_tier', 'appearance', 'has_camera', 'age_years',
            'attached_to', 'average_wait_time', 'day_type'], feature) DESC)::INT AS rank_no,
       rank_no <= 8 AS selected
FROM scores
"""

RATING_BY_SHOPS = """
SELECT shops_around, count(rating) AS rated_rows, avg(rating) AS mean_rating
FROM atm_records
WHERE source_file = 'train' AND shops_around IS NOT NULL
GROUP BY shops_around
"""

REVENUE_TRENDS = """
SELECT attached_to, count(*) AS row_count,
       if(min(rating) < max(rating), regr_slope(revenue, rating), NULL) AS slope,
       if(min(rating) < max(rating), regr_intercept(revenue, rating), NULL) AS intercept,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM atm_records
WHERE source_file = 'train' AND attached_to IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(revenue)
GROUP BY attached_to
"""

DIET_FEATURES = """
SELECT person_id, [gender, age, height, pre_weight, diet]::DOUBLE[] AS features,
       if(isnan(weight_6_weeks), NULL, weight_6_weeks) AS label
FROM diet_trials
"""
