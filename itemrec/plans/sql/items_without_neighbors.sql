-- Titled movies with no stored list, with their rating counts.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), ttl AS (
    SELECT item_id, max(struct_pack(v := version, t := title)).t AS title, max(version) AS version
    FROM title_cells GROUP BY item_id
)
SELECT t.item_id, t.title, (SELECT count(*) FROM cur c WHERE c.item_id = t.item_id) AS n_ratings
FROM ttl t ANTI JOIN model_cells m USING (item_id)
