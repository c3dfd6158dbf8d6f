-- Titled movies with their titled stored neighbours, in list order.
WITH ttl AS (
    SELECT item_id, max(struct_pack(v := version, t := title)).t AS title FROM title_cells GROUP BY item_id
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
)
SELECT e.item_id, a.title, e.pos::INTEGER AS position, e.neighbor_id, b.title AS neighbor_title, e.similarity
FROM ent e JOIN ttl a ON a.item_id = e.item_id JOIN ttl b ON b.item_id = e.neighbor_id
