-- Quantity ranking of every (product, year), NULL last, ties by entity_id then name.
SELECT product, year,
       row_number() OVER (PARTITION BY product, year ORDER BY quantity DESC NULLS LAST, entity_id, entity_name)::BIGINT AS position,
       entity_id, entity_name, COALESCE(quantity, 0.0) AS metric_value
FROM build_panel
