-- Per product: entity count, mean CAGRs (NULL as 0) and whether each is >= 0.
SELECT product, count(*)::BIGINT AS entities,
       avg(COALESCE(cagr_quantity, 0)) AS mean_cagr_quantity, avg(COALESCE(cagr_yield, 0)) AS mean_cagr_yield,
       avg(COALESCE(cagr_quantity, 0)) >= 0 AS quantity_up, avg(COALESCE(cagr_yield, 0)) >= 0 AS yield_up
FROM build_features GROUP BY product
