-- Versions of panel rows: the earliest value by (file, pos) among all deliveries so far, wherever it changes.
WITH cells AS (
  SELECT d.*, v.column_name, string_split(d.file, '/')[2] AS delivery
  FROM decoded_records d JOIN variable_codes v ON d.variable_code = v.variable_code
  WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
), dates AS (
  SELECT DISTINCT product, entity_id, entity_name, year, delivery FROM cells WHERE delivery IS NOT NULL
), states AS (
  SELECT t.product, t.entity_id, t.entity_name, t.year, t.delivery,
         arg_min(value, (file, pos)) FILTER (WHERE column_name = 'planted_area') AS planted_area,
         arg_min(value, (file, pos)) FILTER (WHERE column_name = 'harvested_area') AS harvested_area,
         arg_min(value, (file, pos)) FILTER (WHERE column_name = 'quantity') AS quantity,
         arg_min(value, (file, pos)) FILTER (WHERE column_name = 'yield_rate') AS yield_rate,
         arg_min(value, (file, pos)) FILTER (WHERE column_name = 'output_value') AS output_value
  FROM dates t JOIN cells c ON t.product = c.product AND t.entity_id = c.entity_id AND t.entity_name = c.entity_name
    AND t.year = c.year AND c.delivery <= t.delivery
  GROUP BY ALL
), compared AS (
  SELECT *, lag((planted_area, harvested_area, quantity, yield_rate, output_value)) OVER w AS before FROM states
  WINDOW w AS (PARTITION BY product, entity_id, entity_name, year ORDER BY delivery)
), changes AS (
  SELECT * FROM compared
  WHERE before IS DISTINCT FROM (planted_area, harvested_area, quantity, yield_rate, output_value)
)
SELECT product, entity_id, entity_name, year, delivery AS valid_from,
       lead(delivery) OVER (PARTITION BY product, entity_id, entity_name, year ORDER BY delivery) AS valid_to,
       planted_area, harvested_area, quantity, yield_rate, output_value
FROM changes
