-- One current title per movie.
WITH ttl AS (
    SELECT item_id, max(struct_pack(v := version, t := title)).t AS title, max(version) AS version
    FROM title_cells GROUP BY item_id
)
SELECT item_id, title, version FROM ttl
