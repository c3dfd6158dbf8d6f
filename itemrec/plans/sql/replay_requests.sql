-- Each request scored from the ratings, list and title that were there when it was asked.
WITH req AS (
    SELECT request_id, user_id, item_id, requested_at AS t, epoch_us(requested_at) // 1000 AS ms FROM score_requests
), ttl AS (
    SELECT r.request_id, max(struct_pack(v := c.version, x := c.title)).x AS title
    FROM req r JOIN title_cells c ON c.item_id = r.item_id AND c.version <= r.ms GROUP BY r.request_id
), lst AS (
    SELECT r.request_id, max(struct_pack(v := c.version, x := c.top_items)).x AS top_items
    FROM req r JOIN model_cells c ON c.item_id = r.item_id AND c.version <= r.ms GROUP BY r.request_id
), ent AS (
    SELECT request_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT request_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM lst)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), rated AS (
    SELECT e.request_id, e.pos, e.neighbor_id, e.similarity, max(struct_pack(v := c.version, x := c.rating)).x AS rating
    FROM ent e JOIN req r USING (request_id)
    JOIN rating_cells c ON c.user_id = r.user_id AND c.item_id = e.neighbor_id AND c.ingested_at <= r.t AND isfinite(c.rating)
    GROUP BY ALL
), top AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, neighbor_id DESC) AS rk FROM rated
), agg AS (
    SELECT request_id, sum(similarity * rating) AS num, sum(similarity) AS den FROM top WHERE rk <= 20 GROUP BY ALL
)
SELECT r.request_id, r.user_id, r.item_id, round(num / den, 9) AS score, t.title
FROM agg a JOIN req r USING (request_id) JOIN ttl t USING (request_id) WHERE den <> 0
