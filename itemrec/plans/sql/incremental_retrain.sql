-- Freshly trained lists where they differ from the stored ones, at version 1388448000000.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), cen AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cur
), nrm AS (
    SELECT item_id, sqrt(sum(x * x)) AS norm FROM cen GROUP BY item_id
), c AS (
    SELECT cen.user_id, cen.item_id, cen.x, nrm.norm FROM cen JOIN nrm USING (item_id) WHERE nrm.norm >= 1e-12
), sims AS (
    SELECT a.item_id AS i, b.item_id AS j, round(sum(a.x * b.x) / (max(a.norm) * max(b.norm)), 9) AS sim
    FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), ranked AS (
    SELECT i, j, sim, row_number() OVER (PARTITION BY i ORDER BY sim DESC, j DESC) AS rk FROM sims WHERE sim > 0
), fresh AS (
    SELECT i AS item_id, list(struct_pack(item_id := j, similarity := sim) ORDER BY sim DESC, j DESC) AS top_items
    FROM ranked WHERE rk <= 50 GROUP BY i
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
)
SELECT f.item_id, f.top_items,
       CASE WHEN m.top_items IS NOT NULL AND m.top_items = f.top_items THEN m.version ELSE 1388448000000 END AS version
FROM fresh f LEFT JOIN mdl m USING (item_id)
UNION ALL
SELECT item_id, top_items, version FROM mdl ANTI JOIN fresh USING (item_id)
