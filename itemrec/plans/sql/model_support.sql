-- Users who rate both movies of each stored link.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), links AS (SELECT item_id, neighbor_id, max(similarity) AS similarity FROM ent GROUP BY ALL)
SELECT l.item_id, l.neighbor_id,
       (SELECT count(*) FROM cur a JOIN cur b ON a.user_id = b.user_id WHERE a.item_id = l.item_id AND b.item_id = l.neighbor_id) AS n_common,
       l.similarity
FROM links l
