-- Current ratings counted by value.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
)
SELECT rating + 0.0 AS rating, count(*) AS n FROM cur GROUP BY 1
