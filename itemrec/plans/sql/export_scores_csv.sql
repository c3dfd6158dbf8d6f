-- Predicted ratings as headerless CSV lines user,movie,score,title.
WITH scores AS (WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), ttl AS (
    SELECT item_id, max(struct_pack(v := version, t := title)).t AS title, max(version) AS version
    FROM title_cells GROUP BY item_id
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), req AS (
    SELECT DISTINCT user_id, item_id FROM score_requests
), rated AS (
    SELECT r.user_id, r.item_id, n.neighbor_id, n.similarity, c.rating
    FROM req r JOIN ent n ON n.item_id = r.item_id JOIN cur c ON c.user_id = r.user_id AND c.item_id = n.neighbor_id
), top AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY similarity DESC, neighbor_id DESC) AS rk
    FROM rated
), agg AS (
    SELECT user_id, item_id, sum(similarity * rating) AS num, sum(similarity) AS den FROM top WHERE rk <= 20 GROUP BY ALL
)
SELECT a.user_id, a.item_id, round(num / den, 9) AS score,
       round(num / den, 9)::DECIMAL(18, 9)::DECIMAL(18, 4)::VARCHAR AS score_str, t.title
FROM agg a JOIN ttl t USING (item_id) WHERE den <> 0
)
SELECT user_id::VARCHAR || ',' || item_id::VARCHAR || ',' || score_str || ',' ||
       CASE WHEN regexp_matches(title, '[,"\r\n]') THEN '"' || replace(title, '"', '""') || '"' ELSE title END AS line
FROM scores
