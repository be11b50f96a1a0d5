"""Reference SQL for the rating reports, for DuckDB over a view named ``rating_lines``."""

PARSED_RATING_LINES_SQL = r"""
SELECT line, n,
       CASE WHEN regexp_full_match(f1, '[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(f2, '[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS movie_id,
       CASE WHEN regexp_full_match(f3, '[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS rating,
       CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS rated_at
FROM (
  SELECT line, len(f) AS n, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4
  FROM (
    SELECT line, string_split(line, chr(9)) AS f
    FROM (SELECT CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
          FROM rating_lines) s
  ) p
) q
"""

RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM ({PARSED_RATING_LINES_SQL}) r
WHERE n >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
"""

RATING_LINE_REJECTS_SQL = f"""
SELECT line, CASE WHEN n < 4 THEN 'short' ELSE 'not_number' END AS reason
FROM ({PARSED_RATING_LINES_SQL}) r
WHERE n < 4 OR user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL
"""

RATING_HISTOGRAM_SQL = f"""
SELECT rating, COUNT(*) AS ratings FROM ({RATINGS_SQL}) r WHERE rating BETWEEN 1 AND 5 GROUP BY 1
"""

RATING_STATS_SQL = f"""
SELECT rating, COUNT(*) AS ratings, AVG(rating) AS mean_rating FROM ({RATINGS_SQL}) r GROUP BY 1
"""

RATINGS_BY_TIME_SQL = f"""
SELECT rated_at, COUNT(*) AS ratings, AVG(rating) AS mean_rating FROM ({RATINGS_SQL}) r GROUP BY 1
"""

RATINGS_BY_MOVIE_TIME_SQL = f"""
SELECT movie_id, rated_at, COUNT(*) AS ratings, AVG(rating) AS mean_rating
FROM ({RATINGS_SQL}) r GROUP BY 1, 2
"""

RATINGS_AT_LEAST_THREE_SQL = f"SELECT * FROM ({RATINGS_SQL}) r WHERE rating >= 3"

RATINGS_HIGH_MOVIE_IDS_SQL = f"SELECT * FROM ({RATINGS_SQL}) r WHERE movie_id > 1000"

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT movie_id, COUNT(*) AS ratings, COUNT(DISTINCT user_id) AS raters, AVG(rating) AS mean_rating
FROM ({RATINGS_SQL}) r WHERE rating BETWEEN 1 AND 5 GROUP BY 1
"""

USER_MOVIE_LISTS_SQL = f"""
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, COUNT(*) AS ratings
FROM ({RATINGS_SQL}) r GROUP BY 1
"""

USER_RATING_TRAIL_SQL = f"""
SELECT user_id, string_agg(CAST(rating AS VARCHAR), '' ORDER BY rated_at, movie_id, rating) AS trail,
       COUNT(*) AS length
FROM ({RATINGS_SQL}) r WHERE rating BETWEEN 1 AND 5 GROUP BY 1
"""

USER_RATING_ACTIVITY_SQL = f"""
SELECT user_id, COUNT(*) AS ratings, COUNT(DISTINCT movie_id) AS movies,
       COUNT(DISTINCT floor(rated_at / 86400)) AS active_days,
       MIN(rated_at) AS first_rated_at, MAX(rated_at) AS last_rated_at
FROM ({RATINGS_SQL}) r GROUP BY 1
"""

MONTHLY_MOVIE_CHART_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month, movie_id,
         COUNT(*) AS ratings, AVG(rating) AS mean_rating
  FROM ({RATINGS_SQL}) r WHERE rating BETWEEN 1 AND 5 AND rated_at < 253402300800 GROUP BY 1, 2
), p AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank FROM c)
SELECT p.month, p.rank, p.movie_id, p.ratings, p.mean_rating, q.rank AS previous_rank
FROM p LEFT JOIN p q ON q.movie_id = p.movie_id AND q.month + INTERVAL 1 MONTH = p.month WHERE p.rank <= 10
"""

MOVIE_RATING_TREND_SQL = f"""
WITH r AS (
  SELECT movie_id, rating, rated_at, CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE) AS rated_on
  FROM ({RATINGS_SQL}) x WHERE rating BETWEEN 1 AND 5 AND rated_at < 253402300800
), d AS (SELECT movie_id, rated_on, MAX(rated_at) AS last_at, COUNT(*) AS ratings FROM r GROUP BY 1, 2)
SELECT d.movie_id, d.rated_on, ANY_VALUE(d.ratings) AS ratings,
       SUM(r.rating * pow(0.5, (d.last_at - r.rated_at) / 2592000.0)) / SUM(pow(0.5, (d.last_at - r.rated_at) / 2592000.0)) AS level
FROM d JOIN r ON r.movie_id = d.movie_id AND r.rated_on <= d.rated_on
GROUP BY d.movie_id, d.rated_on
"""

SIMILAR_MOVIES_SQL = f"""
WITH fans AS (SELECT DISTINCT user_id, movie_id FROM ({RATINGS_SQL}) r WHERE rating BETWEEN 3 AND 5),
sizes AS (SELECT movie_id, COUNT(*) AS n FROM fans GROUP BY 1),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, COUNT(*) AS common_users
          FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING COUNT(*) >= 2),
scored AS (SELECT p.*, common_users / (x.n + y.n - common_users) AS similarity
           FROM pairs p JOIN sizes x ON x.movie_id = p.movie_id JOIN sizes y ON y.movie_id = p.similar_id)
SELECT movie_id, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank, similar_id, common_users, similarity
FROM scored QUALIFY rank <= 10
"""
