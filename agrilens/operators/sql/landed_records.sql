-- Archive records of landed files whose audit status is 'ok' (one copy per file).
WITH landed AS (
  SELECT file, any_value(product) AS product, any_value(body) AS body
  FROM payloads GROUP BY file
), arrays AS (
  SELECT file, product, json_extract(body::JSON, '$[*]') AS recs
  FROM landed
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), elements AS (
  SELECT file, product, unnest(generate_series(0, len(recs) - 1)) AS pos, unnest(recs) AS r
  FROM arrays WHERE len(recs) > 0
), ok_files AS (
  SELECT file FROM elements GROUP BY file
  HAVING bool_or(json_exists(r, '$.V')) AND bool_or(json_exists(r, '$.D1N'))
     AND bool_or(json_exists(r, '$.D2C')) AND bool_or(json_exists(r, '$.D3C'))
     AND bool_or(json_exists(r, '$.D3N')) AND bool_or(json_exists(r, '$.D4C'))
     AND bool_or(json_exists(r, '$.D4N'))
)
SELECT file, pos::BIGINT AS pos, product,
       r->>'NC' AS NC, r->>'NN' AS NN, r->>'MC' AS MC, r->>'MN' AS MN, r->>'V' AS V,
       r->>'D1C' AS D1C, r->>'D1N' AS D1N, r->>'D2C' AS D2C, r->>'D2N' AS D2N,
       r->>'D3C' AS D3C, r->>'D3N' AS D3N, r->>'D4C' AS D4C, r->>'D4N' AS D4N
FROM elements WHERE file IN (SELECT file FROM ok_files)
