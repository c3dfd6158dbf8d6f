-- Import the new files, retrain from all cells, upsert at version 1388448000000.
WITH chk AS (
    SELECT line_id, batch_id, line_no, arrived_at, string_split(line, ',') AS f,
           (len(string_split(line, ',')) = 3
            AND regexp_full_match(string_split(line, ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(string_split(line, ',')[3] AS DOUBLE)), false)) AS valid
    FROM rating_lines
), bad AS (SELECT DISTINCT batch_id FROM chk WHERE NOT valid), imported AS (
    SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS DOUBLE) AS rating,
           epoch_ms(arrived_at) AS version
    FROM chk ANTI JOIN bad USING (batch_id)
), allcells AS (
    SELECT user_id, item_id, rating, version FROM rating_cells UNION ALL SELECT * FROM imported
), cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM allcells WHERE isfinite(rating) GROUP BY user_id, item_id
), cen AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM cur
), nrm AS (
    SELECT item_id, sqrt(sum(x * x)) AS norm FROM cen GROUP BY item_id
), c AS (
    SELECT cen.user_id, cen.item_id, cen.x, nrm.norm FROM cen JOIN nrm USING (item_id) WHERE nrm.norm >= 1e-12
), sims AS (
    SELECT a.item_id AS i, b.item_id AS j, round(sum(a.x * b.x) / (max(a.norm) * max(b.norm)), 9) AS sim
    FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), ranked AS (
    SELECT i, j, sim, row_number() OVER (PARTITION BY i ORDER BY sim DESC, j DESC) AS rk FROM sims WHERE sim > 0
), fresh AS (
    SELECT i AS item_id, list(struct_pack(item_id := j, similarity := sim) ORDER BY sim DESC, j DESC) AS top_items
    FROM ranked WHERE rk <= 50 GROUP BY i
), mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items, max(version) AS version
    FROM model_cells GROUP BY item_id
)
SELECT item_id, top_items, 1388448000000 AS version FROM fresh
UNION ALL
SELECT item_id, top_items, version FROM mdl ANTI JOIN fresh USING (item_id)
