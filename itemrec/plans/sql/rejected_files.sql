-- Ratings files holding at least one invalid line.
WITH chk AS (
    SELECT batch_id, file_path, arrived_at, line_no,
           (len(string_split(line, ',')) = 3
            AND regexp_full_match(string_split(line, ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(line, ',')[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(string_split(line, ',')[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(string_split(line, ',')[3] AS DOUBLE)), false)) AS valid
    FROM rating_lines
)
SELECT batch_id, min(file_path) AS file_path, min(arrived_at) AS arrived_at, count(*) AS n_lines,
       sum(CASE WHEN valid THEN 0 ELSE 1 END) AS n_bad, min(CASE WHEN valid THEN NULL ELSE line_no END) AS first_bad_line
FROM chk GROUP BY batch_id HAVING sum(CASE WHEN valid THEN 0 ELSE 1 END) > 0
