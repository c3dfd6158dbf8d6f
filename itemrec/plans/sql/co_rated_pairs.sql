-- Pairs with a common rater: dot product of centred ratings and rater count.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), cen AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cur
)
SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.x * b.x) AS dot, count(*) AS n_common
FROM cen a JOIN cen b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
