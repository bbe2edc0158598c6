-- Distinct (entity_id, entity_name) numbered by name in code-point order, then id.
SELECT row_number() OVER (ORDER BY entity_name, entity_id)::BIGINT AS position, entity_id, entity_name
FROM (SELECT DISTINCT entity_id, entity_name FROM build_panel WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL)
