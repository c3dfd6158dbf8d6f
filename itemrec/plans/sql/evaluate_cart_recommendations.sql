-- Where the rest of each cart ranks the movie that was added last.
WITH last AS (
    SELECT cart_id, max(struct_pack(t := added_at, i := item_id)).i AS hidden FROM cart_lines
    GROUP BY cart_id HAVING count(DISTINCT item_id) > 1
), shown AS (
    SELECT DISTINCT cart_id, item_id FROM cart_lines JOIN last USING (cart_id) WHERE item_id <> hidden
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS j, e.similarity AS s FROM (SELECT item_id, unnest(top_items) AS e FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), sc AS (
    SELECT cart_id, j, round(sum(s), 9) AS score FROM shown JOIN ent USING (item_id)
    WHERE j IN (SELECT item_id FROM title_cells) GROUP BY ALL
), rk AS (
    SELECT cart_id, j, row_number() OVER (PARTITION BY cart_id ORDER BY score DESC, j DESC) AS r
    FROM sc ANTI JOIN shown ON shown.cart_id = sc.cart_id AND shown.item_id = sc.j
)
SELECT count(*) AS n_carts, count(r) AS n_found, avg(CASE WHEN r <= 10 THEN 1 ELSE 0 END) AS hit_rate_10, avg(coalesce(1 / r, 0)) AS mrr
FROM last LEFT JOIN rk ON rk.cart_id = last.cart_id AND rk.j = last.hidden
