-- Rows of the ratings files whose every line is valid, versioned by arrival.
WITH chk AS (
    SELECT line_id, batch_id, line_no, arrived_at, string_split(line, ',') AS f,
           (len(string_split(line, ',')) = 3
            AND regexp_full_match(string_split(line, ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(string_split(line, ',')[3] AS DOUBLE)), false)) AS valid
    FROM rating_lines
), bad AS (SELECT DISTINCT batch_id FROM chk WHERE NOT valid)
SELECT batch_id, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating, epoch_ms(arrived_at) AS version
FROM chk ANTI JOIN bad USING (batch_id)
