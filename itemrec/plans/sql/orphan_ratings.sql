-- Rated movies that have no title.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
)
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM cur ANTI JOIN title_cells t USING (item_id) GROUP BY item_id
