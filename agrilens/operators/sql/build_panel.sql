-- Panel: earliest non-NULL value by (file, pos) of each measure per (product, entity, name, year).
WITH cells AS (
  SELECT d.*, v.column_name FROM decoded_records d JOIN variable_codes v ON d.variable_code = v.variable_code
  WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
)
SELECT year, entity_id, entity_name, product,
       arg_min(value, (file, pos)) FILTER (WHERE column_name = 'planted_area') AS planted_area,
       arg_min(value, (file, pos)) FILTER (WHERE column_name = 'harvested_area') AS harvested_area,
       arg_min(value, (file, pos)) FILTER (WHERE column_name = 'quantity') AS quantity,
       arg_min(value, (file, pos)) FILTER (WHERE column_name = 'yield_rate') AS yield_rate,
       arg_min(value, (file, pos)) FILTER (WHERE column_name = 'output_value') AS output_value
FROM cells GROUP BY product, entity_id, entity_name, year
