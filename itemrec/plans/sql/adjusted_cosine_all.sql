-- Adjusted cosine similarity of every co-rated pair, both directions.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), cen AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cur
), nrm AS (
    SELECT item_id, sqrt(sum(x * x)) AS norm FROM cen GROUP BY item_id
), c AS (
    SELECT cen.*, nrm.norm FROM cen JOIN nrm USING (item_id) WHERE nrm.norm >= 1e-12
)
SELECT a.item_id AS item_id, b.item_id AS neighbor_id,
       round(sum(a.x * b.x) / (max(a.norm) * max(b.norm)), 9) AS similarity
FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY 1, 2
