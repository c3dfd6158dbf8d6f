-- Neighbours in current lists that have no title.
WITH mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
)
SELECT neighbor_id, count(DISTINCT item_id) AS n_lists
FROM ent ANTI JOIN title_cells t ON t.item_id = ent.neighbor_id GROUP BY neighbor_id
