-- Cells delivered with two or more distinct values, and the value the panel keeps.
WITH c AS (
  SELECT * FROM decoded_records
  WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
)
SELECT product, entity_id, entity_name, year, variable_code,
       arg_min(value, (file, pos)) AS kept, arg_min(file, (file, pos)) AS kept_file,
       count(DISTINCT value)::BIGINT AS distinct_values,
       count(DISTINCT split_part(file, '/', 2))::BIGINT AS deliveries
FROM c GROUP BY product, entity_id, entity_name, year, variable_code
HAVING count(DISTINCT value) >= 2
