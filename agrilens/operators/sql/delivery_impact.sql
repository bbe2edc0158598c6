-- What each delivery brought per product, measured against the first delivery that has a cell.
WITH c AS (
  SELECT d.*, v.column_name, string_split(d.file, '/')[2] AS delivery
  FROM decoded_records d JOIN (SELECT DISTINCT variable_code, column_name FROM variable_codes) v USING (variable_code)
  WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
), per_delivery AS (
  SELECT product, entity_id, entity_name, year, variable_code, column_name, delivery, arg_min(value, (file, pos)) AS value
  FROM c WHERE delivery IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER w AS turn, first_value(value) OVER w AS standing FROM per_delivery
  WINDOW w AS (PARTITION BY product, entity_id, entity_name, year, variable_code ORDER BY delivery)
)
SELECT delivery, product, count(*)::BIGINT AS cells,
       count(*) FILTER (turn = 1)::BIGINT AS added,
       count(*) FILTER (turn > 1 AND value = standing)::BIGINT AS unchanged,
       count(*) FILTER (turn > 1 AND value <> standing)::BIGINT AS revised,
       COALESCE(sum(value - standing) FILTER (turn > 1 AND value <> standing AND column_name = 'quantity'), 0.0) AS ignored_quantity
FROM ranked GROUP BY delivery, product
