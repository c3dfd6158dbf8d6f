-- Each movie's rating count, mean, lowest and highest.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
)
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM cur GROUP BY item_id
