-- Per panel column: type, row count and non-NULL count.
SELECT 'year' AS "column", 'BIGINT' AS type, count(*)::BIGINT AS rows, count(year)::BIGINT AS non_null FROM build_panel
UNION ALL SELECT 'entity_id', 'BIGINT', count(*), count(entity_id) FROM build_panel
UNION ALL SELECT 'entity_name', 'STRING', count(*), count(entity_name) FROM build_panel
UNION ALL SELECT 'product', 'STRING', count(*), count(product) FROM build_panel
UNION ALL SELECT 'planted_area', 'DOUBLE', count(*), count(planted_area) FROM build_panel
UNION ALL SELECT 'harvested_area', 'DOUBLE', count(*), count(harvested_area) FROM build_panel
UNION ALL SELECT 'quantity', 'DOUBLE', count(*), count(quantity) FROM build_panel
UNION ALL SELECT 'yield_rate', 'DOUBLE', count(*), count(yield_rate) FROM build_panel
UNION ALL SELECT 'output_value', 'DOUBLE', count(*), count(output_value) FROM build_panel
