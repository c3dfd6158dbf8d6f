-- Every ratings line with its verdict and its file's verdict.
WITH chk AS (
    SELECT line_id, batch_id, line_no, arrived_at, string_split(line, ',') AS f,
           (len(string_split(line, ',')) = 3
            AND regexp_full_match(string_split(line, ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(string_split(line, ',')[3] AS DOUBLE)), false)) AS valid
    FROM rating_lines
), bad AS (SELECT DISTINCT batch_id FROM chk WHERE NOT valid)
SELECT line_id, batch_id, valid, batch_id NOT IN (SELECT batch_id FROM bad) AS batch_ok,
       CASE WHEN valid THEN CAST(f[1] AS BIGINT) END AS user_id, CASE WHEN valid THEN CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN valid THEN CAST(f[3] AS DOUBLE) END AS rating
FROM chk
