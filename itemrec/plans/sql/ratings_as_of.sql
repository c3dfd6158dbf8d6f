-- The ratings as they stood at version 1370044800000.
SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
FROM rating_cells WHERE isfinite(rating) AND version <= 1370044800000 GROUP BY user_id, item_id
