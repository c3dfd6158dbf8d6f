-- Every candidate of every cart with its summed similarity.
WITH mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity, pos
    FROM (SELECT item_id, unnest(top_items) AS e, generate_subscripts(top_items, 1) AS pos FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), cart AS (SELECT DISTINCT cart_id, item_id FROM cart_lines)
SELECT c.cart_id, n.neighbor_id AS item_id, round(sum(n.similarity), 9) AS score
FROM cart c JOIN ent n USING (item_id) GROUP BY ALL
