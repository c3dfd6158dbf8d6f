-- Each user's mean current rating.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
)
SELECT user_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM cur GROUP BY user_id
