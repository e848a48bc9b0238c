"""DuckDB reference queries for the soil and crop jobs."""

from itertools import combinations

from tabseries.plans.sql_parts import correlation, finite, summary_stats

_MEASURES = ("nitrogen", "phosphorus", "potassium", "ph")

CROP_F1_REPORT = """
    WITH used AS (SELECT * FROM soil_measures WHERE crop IS NOT NULL AND isfinite(potassium)),
    means AS (SELECT crop, avg(potassium) AS mean FROM used GROUP BY crop),
    chosen AS (
        SELECT u.crop,
               (SELECT m.crop FROM means m ORDER BY abs(mean - potassium), m.crop LIMIT 1) AS choice
        FROM used u),
    scores AS (
        SELECT crop, count(*) AS support,
               (SELECT count(*) FROM chosen other WHERE other.choice = c.crop) AS predicted,
               count(*) FILTER (choice = crop) AS correct
        FROM chosen c GROUP BY crop)
    SELECT *, 2 * correct / (support + predicted) AS f1,
           sum(f1 * support) OVER () / sum(support) OVER () AS weighted_f1
    FROM scores"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {correlation(finite(a), finite(b))} "
    "FROM soil_measures"
    for a, b in combinations(_MEASURES, 2)
)

SOIL_COLLINEAR_FEATURES = f"""
    SELECT *, CASE WHEN abs(correlation) > 0.7 THEN feature_a END AS drop_feature FROM ({_PAIRS})"""

SOIL_PROFILE_BY_CROP = " UNION ALL ".join(
    f"SELECT crop, '{name}' AS measure, count({finite(name)}) AS n, {summary_stats(finite(name))} "
    "FROM soil_measures WHERE crop IS NOT NULL GROUP BY crop"
    for name in _MEASURES
)
