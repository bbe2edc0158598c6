-- Per feature column: type, row count and non-NULL count.
SELECT 'entity_id' AS "column", 'BIGINT' AS type, count(*)::BIGINT AS rows, count(entity_id)::BIGINT AS non_null FROM build_features
UNION ALL SELECT 'entity_name', 'STRING', count(*), count(entity_name) FROM build_features
UNION ALL SELECT 'product', 'STRING', count(*), count(product) FROM build_features
UNION ALL SELECT 'mean_quantity', 'DOUBLE', count(*), count(mean_quantity) FROM build_features
UNION ALL SELECT 'mean_area', 'DOUBLE', count(*), count(mean_area) FROM build_features
UNION ALL SELECT 'median_yield', 'DOUBLE', count(*), count(median_yield) FROM build_features
UNION ALL SELECT 'mean_value', 'DOUBLE', count(*), count(mean_value) FROM build_features
UNION ALL SELECT 'volatility', 'DOUBLE', count(*), count(volatility) FROM build_features
UNION ALL SELECT 'cagr_quantity', 'DOUBLE', count(*), count(cagr_quantity) FROM build_features
UNION ALL SELECT 'cagr_yield', 'DOUBLE', count(*), count(cagr_yield) FROM build_features
UNION ALL SELECT 'slope', 'DOUBLE', count(*), count(slope) FROM build_features
UNION ALL SELECT 'relative_slope', 'DOUBLE', count(*), count(relative_slope) FROM build_features
UNION ALL SELECT 'mean_share', 'DOUBLE', count(*), count(mean_share) FROM build_features
UNION ALL SELECT 'mean_area_loss', 'DOUBLE', count(*), count(mean_area_loss) FROM build_features
