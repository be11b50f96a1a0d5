"""Reference SQL for the review reports, for DuckDB over ``review_lines`` and
``review_extra_lines``."""


def _parsed(table: str, batch: str) -> str:
    return f"""
SELECT '{batch}' AS batch, line, len(f) AS n,
       CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
       f[2] AS item, f[3] AS category,
       CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS INTEGER) END AS reviews
FROM (SELECT line, string_split(line, ',') AS f
      FROM (SELECT CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
            FROM {table}) s) p
"""


PARSED_FIRST_SQL = _parsed("review_lines", "first")
PARSED_EXTRA_SQL = _parsed("review_extra_lines", "extra")

_VALID = "line <> 'id,item,cateogry,reviews' AND n >= 4 AND reviews IS NOT NULL"

FIRST_REVIEWS_SQL = f"SELECT id, item, category, reviews FROM ({PARSED_FIRST_SQL}) p WHERE {_VALID}"
EXTRA_REVIEWS_SQL = f"SELECT id, item, category, reviews FROM ({PARSED_EXTRA_SQL}) p WHERE {_VALID}"

REVIEW_LINE_REJECTS_SQL = f"""
SELECT batch, line, CASE WHEN n < 4 THEN 'short' ELSE 'bad_count' END AS reason
FROM (SELECT * FROM ({PARSED_FIRST_SQL}) a UNION ALL SELECT * FROM ({PARSED_EXTRA_SQL}) b) p
WHERE line <> 'id,item,cateogry,reviews' AND (n < 4 OR reviews IS NULL)
"""

CATEGORY_REVIEW_MEAN_SQL = f"""
SELECT category, COUNT(*) AS lines, AVG(reviews) AS reviews_mean FROM ({FIRST_REVIEWS_SQL}) r GROUP BY 1
"""

ITEM_REVIEW_TOTALS_SQL = f"""
SELECT item, COUNT(*) AS lines, SUM(reviews) AS reviews_sum, SUM(reviews) / COUNT(*) AS reviews_mean
FROM (SELECT item, reviews FROM ({FIRST_REVIEWS_SQL}) a UNION ALL SELECT item, reviews FROM ({EXTRA_REVIEWS_SQL}) b) u
GROUP BY 1
"""

REVIEW_ITEM_INITIALS_SQL = f"""
SELECT substring(item, 1, 1) AS initial, list(item ORDER BY item) AS items, COUNT(*) AS lines
FROM ({FIRST_REVIEWS_SQL}) r GROUP BY 1
"""

REVIEW_ITEM_WORDS_SQL = f"""
SELECT token, COUNT(*) AS occurrences
FROM (SELECT unnest(string_split(item, ' ')) AS token FROM ({FIRST_REVIEWS_SQL}) r) t GROUP BY 1
"""

REVIEW_BATCHES_UNION_SQL = f"""
SELECT id, item, category, reviews, 'first' AS batch FROM ({FIRST_REVIEWS_SQL}) a
UNION ALL SELECT id, item, category, reviews, 'extra' AS batch FROM ({EXTRA_REVIEWS_SQL}) b
"""

REVIEW_ITEMS_IN_BOTH_SQL = f"""
SELECT item FROM ({FIRST_REVIEWS_SQL}) a INTERSECT SELECT item FROM ({EXTRA_REVIEWS_SQL}) b
"""

REVIEW_ITEMS_ONLY_FIRST_SQL = f"""
SELECT item, reviews FROM ({FIRST_REVIEWS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM ({EXTRA_REVIEWS_SQL}) b WHERE b.item = a.item)
"""


def _join(kind: str) -> str:
    item = "b.item" if kind == "RIGHT" else "a.item"
    return f"""
SELECT {item} AS item, a.reviews AS first_reviews, b.reviews AS extra_reviews
FROM ({FIRST_REVIEWS_SQL}) a {kind} JOIN ({EXTRA_REVIEWS_SQL}) b ON a.item = b.item
"""


REVIEW_BATCHES_INNER_JOIN_SQL = _join("INNER")
REVIEW_BATCHES_LEFT_JOIN_SQL = _join("LEFT")
REVIEW_BATCHES_RIGHT_JOIN_SQL = _join("RIGHT")

_TIDY = "trim(regexp_replace(lower({0}), ' +', ' ', 'g'), ' ') AS {0}"

MENU_CATALOGUE_SQL = f"""
WITH p AS (
  SELECT item, category, COUNT(*) AS lines, SUM(reviews) AS reviews_sum
  FROM (SELECT {_TIDY.format('item')}, {_TIDY.format('category')}, reviews
        FROM (SELECT * FROM ({FIRST_REVIEWS_SQL}) a UNION ALL SELECT * FROM ({EXTRA_REVIEWS_SQL}) b) r) t
  GROUP BY ALL
)
SELECT item, FIRST(category ORDER BY lines DESC, category) AS category, COUNT(*) AS categories,
       SUM(lines) AS lines, SUM(reviews_sum) AS reviews_sum
FROM p GROUP BY item
"""
