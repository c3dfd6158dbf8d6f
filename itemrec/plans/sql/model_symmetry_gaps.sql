-- One-way links of the current lists.
WITH mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), links AS (
    SELECT item_id, neighbor_id, max(similarity) AS similarity FROM ent WHERE neighbor_id <> item_id GROUP BY ALL
)
SELECT l.item_id, l.neighbor_id, l.similarity, l.neighbor_id IN (SELECT item_id FROM mdl) AS back_list
FROM links l ANTI JOIN ent b ON b.item_id = l.neighbor_id AND b.neighbor_id = l.item_id
