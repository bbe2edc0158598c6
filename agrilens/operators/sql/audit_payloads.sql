-- Per landed file: copies, first landing, records and status.
WITH landed AS (
  SELECT file, any_value(product) AS product, min(landed_at) AS landed_at, count(*)::BIGINT AS copies,
         any_value(body) AS body
  FROM payloads GROUP BY file
), parsed AS (
  SELECT *, COALESCE(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS is_array FROM landed
), elements AS (
  SELECT file, unnest(json_extract(CASE WHEN is_array THEN body END, '$[*]')) AS r FROM parsed WHERE is_array
), keys AS (
  SELECT file, bool_or(json_exists(r, '$.V')) AND bool_or(json_exists(r, '$.D1N')) AND bool_or(json_exists(r, '$.D2C'))
           AND bool_or(json_exists(r, '$.D3C')) AND bool_or(json_exists(r, '$.D3N')) AND bool_or(json_exists(r, '$.D4C'))
           AND bool_or(json_exists(r, '$.D4N')) AS all_keys
  FROM elements GROUP BY file
)
SELECT p.file, p.product, p.landed_at, p.copies,
       COALESCE(json_array_length(CASE WHEN p.is_array THEN p.body END), 0)::BIGINT AS records,
       CASE WHEN p.body IS NULL THEN 'missing' WHEN NOT p.is_array THEN 'malformed'
            WHEN json_array_length(CASE WHEN p.is_array THEN p.body END) = 0 THEN 'empty'
            WHEN NOT k.all_keys THEN 'invalid' ELSE 'ok' END AS status
FROM parsed p LEFT JOIN keys k USING (file)
