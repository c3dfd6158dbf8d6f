-- Predictions for every request from a freshly trained model.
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
), ttl AS (
    SELECT item_id, max(struct_pack(v := version, t := title)).t AS title FROM title_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity FROM (SELECT item_id, unnest(top_items) AS e FROM fresh)
), req AS (
    SELECT DISTINCT user_id, item_id FROM score_requests SEMI JOIN ttl USING (item_id)
), rated AS (
    SELECT r.user_id, r.item_id, n.neighbor_id, n.similarity, c.rating
    FROM req r JOIN ent n ON n.item_id = r.item_id JOIN cur c ON c.user_id = r.user_id AND c.item_id = n.neighbor_id
), top AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY similarity DESC, neighbor_id DESC) AS rk FROM rated
), agg AS (
    SELECT user_id, item_id, sum(similarity * rating) AS num, sum(similarity) AS den FROM top WHERE rk <= 20 GROUP BY ALL
)
SELECT a.user_id, a.item_id, round(num / den, 9) AS score,
       round(num / den, 9)::DECIMAL(18, 9)::DECIMAL(18, 4)::VARCHAR AS score_str, t.title
FROM agg a JOIN ttl t USING (item_id) WHERE den <> 0
