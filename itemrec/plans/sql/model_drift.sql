-- Stored current lists against freshly trained ones, by shared neighbours.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), cen AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cur
), nrm AS (
    SELECT item_id, sqrt(sum(x * x)) AS norm FROM cen GROUP BY item_id
), c AS (
    SELECT cen.user_id, cen.item_id, cen.x, nrm.norm FROM cen JOIN nrm USING (item_id) WHERE nrm.norm >= 1e-12
), sims AS (
    SELECT a.item_id AS i, b.item_id AS j, round(sum(a.x * b.x) / (max(a.norm) * max(b.norm)), 9) AS sim
    FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY 1, 2
), ranked AS (
    SELECT i, j, sim, row_number() OVER (PARTITION BY i ORDER BY sim DESC, j DESC) AS rk
    FROM sims WHERE sim > 0
), fresh AS (
    SELECT i AS item_id, j AS neighbor_id FROM ranked WHERE rk <= 50
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items FROM model_cells GROUP BY item_id
), stored AS (
    SELECT DISTINCT item_id, e.item_id AS neighbor_id FROM (SELECT item_id, unnest(top_items) AS e FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), both_sets AS (
    SELECT coalesce(s.item_id, f.item_id) AS item_id, s.neighbor_id AS s, f.neighbor_id AS f
    FROM stored s FULL JOIN fresh f ON s.item_id = f.item_id AND s.neighbor_id = f.neighbor_id
)
SELECT item_id, count(s) AS n_stored, count(f) AS n_fresh, count(*) FILTER (WHERE s IS NOT NULL AND f IS NOT NULL) AS n_common,
       round(count(*) FILTER (WHERE s IS NOT NULL AND f IS NOT NULL) / count(*), 9) AS jaccard
FROM both_sets GROUP BY item_id
