-- Current ratings minus the user's mean.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), cen AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cur
)
SELECT user_id, item_id, x AS centered FROM cen
