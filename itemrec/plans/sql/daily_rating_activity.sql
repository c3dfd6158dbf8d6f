-- Rating writes per UTC day of their version.
SELECT DATE '1970-01-01' + CAST(floor(version / 86400000) AS INTEGER) AS day, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM rating_cells WHERE version <> 0 GROUP BY 1
