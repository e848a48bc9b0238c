"""DuckDB reference queries for the app store jobs."""

from tabseries.plans.sql_parts import box_plot, finite, histogram, parse_decimal

APP_CATALOG_STUDY = f"""
    SELECT app, category, {finite("l.rating")} AS rating, {finite("l.size_mb")} AS size_mb,
           {parse_decimal("regexp_replace(l.installs, '[+,$]', '', 'g')")} AS installs,
           {parse_decimal("regexp_replace(l.price, '[+,$]', '', 'g')")} AS price, app_type
    FROM (SELECT DISTINCT * FROM apps) l"""

APP_CATEGORY_SUMMARY = f"""
    SELECT category, count(*) AS listings, count(DISTINCT app) AS distinct_apps,
           count(*) / sum(count(*)) OVER () AS share,
           100 * count(*) FILTER (installs >= 1000000) / count(*) AS pct_million
    FROM ({APP_CATALOG_STUDY}) WHERE category IS NOT NULL GROUP BY category"""

_RATINGS = f"SELECT '' AS measure, rating AS x FROM ({APP_CATALOG_STUDY}) WHERE rating IS NOT NULL"

APP_RATING_HISTOGRAM = f"""
    SELECT bin, bin_from, bin_to, n AS listings, mean AS mean_rating
    FROM ({histogram(_RATINGS, 16)})"""

APP_RATING_GRIDS = f"""
    WITH kept AS (
        SELECT *, count(category) OVER (PARTITION BY category) AS category_size
        FROM ({APP_CATALOG_STUDY}) WHERE rating IS NOT NULL AND size_mb IS NOT NULL),
    points AS (
        SELECT 'size' AS plot, size_mb AS x, rating FROM kept WHERE category_size >= 250
        UNION ALL
        SELECT 'price', price, rating FROM kept WHERE app_type = 'Paid' AND price IS NOT NULL),
    cells AS (
        SELECT plot, floor(x / 5)::BIGINT AS x_bin, floor(2 * rating)::BIGINT AS rating_bin,
               count(*) AS listings
        FROM points GROUP BY ALL)
    SELECT *, (sum(listings) OVER (PARTITION BY plot, x_bin))::BIGINT AS x_total,
              (sum(listings) OVER (PARTITION BY plot, rating_bin))::BIGINT AS rating_total
    FROM cells"""

APP_PRICE_SPREAD = f"""
    SELECT category, price, count(*) AS listings,
           CASE WHEN price < 100 THEN 'regular' WHEN price > 200 THEN 'junk' ELSE 'high' END AS band
    FROM ({APP_CATALOG_STUDY})
    WHERE price IS NOT NULL AND category IN (
        'GAME', 'FAMILY', 'PHOTOGRAPHY', 'MEDICAL', 'TOOLS', 'FINANCE', 'LIFESTYLE', 'BUSINESS')
    GROUP BY category, price"""

APP_INSTALLS_BOX = box_plot(
    f"SELECT app_type, installs AS x FROM ({APP_CATALOG_STUDY}) WHERE app_type IN ('Paid', 'Free')",
    "app_type",
)

APP_REVIEW_SENTIMENT = box_plot(
    """
    SELECT app_type, sentiment_polarity AS x
    FROM app_reviews JOIN (SELECT DISTINCT * FROM apps) USING (app)
    WHERE review <> '' AND sentiment <> ''""",
    "app_type",
)

APP_LISTING_REVIEWS = f"""
    SELECT * EXCLUDE (listing) FROM (
        SELECT l.*, count(*) AS reviews, count(*) FILTER (sentiment = 'Positive') AS positive,
               count(*) FILTER (sentiment = 'Neutral') AS neutral,
               count(*) FILTER (sentiment = 'Negative') AS negative,
               avg({finite("sentiment_polarity")}) AS mean_polarity
        FROM (SELECT *, row_number() OVER () AS listing FROM ({APP_CATALOG_STUDY})) l
        JOIN app_reviews r ON l.app IS NOT DISTINCT FROM r.app
        WHERE review <> '' AND sentiment <> '' GROUP BY ALL)"""
