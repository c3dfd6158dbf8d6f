-- One row per entry of each current list, with its position.
WITH mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items FROM model_cells GROUP BY item_id
)
SELECT item_id, pos::INTEGER AS position, e.item_id AS neighbor_id, e.similarity AS similarity
FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
