-- Requests without a prediction and the first reason why.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), ttl AS (
    SELECT item_id, max(struct_pack(v := version, t := title)).t AS title FROM title_cells GROUP BY item_id
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), allreq AS (SELECT DISTINCT user_id, item_id FROM score_requests), rated AS (
    SELECT r.user_id, r.item_id, n.neighbor_id, n.similarity
    FROM allreq r JOIN ent n ON n.item_id = r.item_id JOIN cur c ON c.user_id = r.user_id AND c.item_id = n.neighbor_id
), top AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY similarity DESC, neighbor_id DESC) AS rk FROM rated
), w AS (SELECT user_id, item_id, sum(similarity) AS weight FROM top WHERE rk <= 20 GROUP BY ALL)
SELECT * FROM (
    SELECT r.user_id, r.item_id,
           CASE WHEN r.user_id NOT IN (SELECT user_id FROM cur) THEN 'unknown_user'
                WHEN r.item_id NOT IN (SELECT item_id FROM ent) THEN 'no_list'
                WHEN r.item_id NOT IN (SELECT item_id FROM ttl) THEN 'no_title'
                WHEN w.weight IS NULL THEN 'no_rated_neighbor'
                WHEN w.weight = 0 THEN 'zero_weight' END AS reason
    FROM allreq r LEFT JOIN w USING (user_id, item_id)
) WHERE reason IS NOT NULL
