-- Per archived file: rows, distinct records, caption, required keys absent everywhere, status.
WITH f AS (
  SELECT file, any_value(product) AS product, split_part(file, '/', 2) AS delivery, count(*)::BIGINT AS rows,
         count(DISTINCT pos)::BIGINT AS records, bool_or(pos = 0) AS has_caption,
         list_filter(['V', 'D1N', 'D2C', 'D3C', 'D3N', 'D4C', 'D4N'],
           lambda k: (k = 'V' AND count(V) = 0) OR (k = 'D1N' AND count(D1N) = 0) OR (k = 'D2C' AND count(D2C) = 0)
             OR (k = 'D3C' AND count(D3C) = 0) OR (k = 'D3N' AND count(D3N) = 0) OR (k = 'D4C' AND count(D4C) = 0)
             OR (k = 'D4N' AND count(D4N) = 0)) AS missing_keys
  FROM survey_cells GROUP BY file
)
SELECT *, CASE WHEN len(missing_keys) > 0 THEN 'invalid' ELSE 'ok' END AS status FROM f
