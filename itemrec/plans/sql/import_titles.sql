-- Rows of the title files whose every line is valid, versioned by arrival.
WITH tchk AS (
    SELECT line_id, batch_id, line_no, arrived_at,
           regexp_full_match(line, '("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)') AS shaped,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 1) AS raw_id,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 2) AS raw_title
    FROM title_lines
), tun AS (
    SELECT *, CASE WHEN starts_with(raw_id, '"') THEN replace(raw_id[2:-2], '""', '"') ELSE raw_id END AS id_text,
              CASE WHEN starts_with(raw_title, '"') THEN replace(raw_title[2:-2], '""', '"') ELSE raw_title END AS title_text
    FROM tchk
), tval AS (
    SELECT *, shaped AND regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL AS valid FROM tun
), tbad AS (SELECT DISTINCT batch_id FROM tval WHERE NOT valid)
SELECT batch_id, line_no, CAST(id_text AS BIGINT) AS item_id, title_text AS title, epoch_ms(arrived_at) AS version
FROM tval ANTI JOIN tbad USING (batch_id)
