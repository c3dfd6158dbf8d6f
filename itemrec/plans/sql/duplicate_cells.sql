-- Rating rows written more than once with identical content.
SELECT user_id, item_id, rating, version, ingested_at, count(*) AS copies
FROM rating_cells GROUP BY ALL HAVING count(*) >= 2
