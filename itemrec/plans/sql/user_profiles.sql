-- One map per user from movie to current rating.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
)
SELECT user_id, map_from_entries(list(struct_pack(k := item_id, v := rating) ORDER BY item_id)) AS ratings
FROM cur GROUP BY user_id
