-- Pearson r of every ordered pair of the ten features within each product.
SELECT product, 'mean_quantity' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN count(mean_quantity) >= 2 AND var_pop(mean_quantity) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(mean_quantity, mean_area) >= 2 AND regr_sxx(mean_quantity, mean_area) > 0 AND regr_syy(mean_quantity, mean_area) > 0 THEN greatest(least(regr_sxy(mean_quantity, mean_area) / sqrt(regr_sxx(mean_quantity, mean_area) * regr_syy(mean_quantity, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(mean_quantity, median_yield) >= 2 AND regr_sxx(mean_quantity, median_yield) > 0 AND regr_syy(mean_quantity, median_yield) > 0 THEN greatest(least(regr_sxy(mean_quantity, median_yield) / sqrt(regr_sxx(mean_quantity, median_yield) * regr_syy(mean_quantity, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(mean_quantity, mean_value) >= 2 AND regr_sxx(mean_quantity, mean_value) > 0 AND regr_syy(mean_quantity, mean_value) > 0 THEN greatest(least(regr_sxy(mean_quantity, mean_value) / sqrt(regr_sxx(mean_quantity, mean_value) * regr_syy(mean_quantity, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(mean_quantity, volatility) >= 2 AND regr_sxx(mean_quantity, volatility) > 0 AND regr_syy(mean_quantity, volatility) > 0 THEN greatest(least(regr_sxy(mean_quantity, volatility) / sqrt(regr_sxx(mean_quantity, volatility) * regr_syy(mean_quantity, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(mean_quantity, cagr_quantity) >= 2 AND regr_sxx(mean_quantity, cagr_quantity) > 0 AND regr_syy(mean_quantity, cagr_quantity) > 0 THEN greatest(least(regr_sxy(mean_quantity, cagr_quantity) / sqrt(regr_sxx(mean_quantity, cagr_quantity) * regr_syy(mean_quantity, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(mean_quantity, cagr_yield) >= 2 AND regr_sxx(mean_quantity, cagr_yield) > 0 AND regr_syy(mean_quantity, cagr_yield) > 0 THEN greatest(least(regr_sxy(mean_quantity, cagr_yield) / sqrt(regr_sxx(mean_quantity, cagr_yield) * regr_syy(mean_quantity, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(mean_quantity, slope) >= 2 AND regr_sxx(mean_quantity, slope) > 0 AND regr_syy(mean_quantity, slope) > 0 THEN greatest(least(regr_sxy(mean_quantity, slope) / sqrt(regr_sxx(mean_quantity, slope) * regr_syy(mean_quantity, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(mean_quantity, mean_share) >= 2 AND regr_sxx(mean_quantity, mean_share) > 0 AND regr_syy(mean_quantity, mean_share) > 0 THEN greatest(least(regr_sxy(mean_quantity, mean_share) / sqrt(regr_sxx(mean_quantity, mean_share) * regr_syy(mean_quantity, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_quantity' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(mean_quantity, mean_area_loss) >= 2 AND regr_sxx(mean_quantity, mean_area_loss) > 0 AND regr_syy(mean_quantity, mean_area_loss) > 0 THEN greatest(least(regr_sxy(mean_quantity, mean_area_loss) / sqrt(regr_sxx(mean_quantity, mean_area_loss) * regr_syy(mean_quantity, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(mean_area, mean_quantity) >= 2 AND regr_sxx(mean_area, mean_quantity) > 0 AND regr_syy(mean_area, mean_quantity) > 0 THEN greatest(least(regr_sxy(mean_area, mean_quantity) / sqrt(regr_sxx(mean_area, mean_quantity) * regr_syy(mean_area, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'mean_area' AS feature_b, CASE WHEN count(mean_area) >= 2 AND var_pop(mean_area) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(mean_area, median_yield) >= 2 AND regr_sxx(mean_area, median_yield) > 0 AND regr_syy(mean_area, median_yield) > 0 THEN greatest(least(regr_sxy(mean_area, median_yield) / sqrt(regr_sxx(mean_area, median_yield) * regr_syy(mean_area, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(mean_area, mean_value) >= 2 AND regr_sxx(mean_area, mean_value) > 0 AND regr_syy(mean_area, mean_value) > 0 THEN greatest(least(regr_sxy(mean_area, mean_value) / sqrt(regr_sxx(mean_area, mean_value) * regr_syy(mean_area, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(mean_area, volatility) >= 2 AND regr_sxx(mean_area, volatility) > 0 AND regr_syy(mean_area, volatility) > 0 THEN greatest(least(regr_sxy(mean_area, volatility) / sqrt(regr_sxx(mean_area, volatility) * regr_syy(mean_area, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(mean_area, cagr_quantity) >= 2 AND regr_sxx(mean_area, cagr_quantity) > 0 AND regr_syy(mean_area, cagr_quantity) > 0 THEN greatest(least(regr_sxy(mean_area, cagr_quantity) / sqrt(regr_sxx(mean_area, cagr_quantity) * regr_syy(mean_area, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(mean_area, cagr_yield) >= 2 AND regr_sxx(mean_area, cagr_yield) > 0 AND regr_syy(mean_area, cagr_yield) > 0 THEN greatest(least(regr_sxy(mean_area, cagr_yield) / sqrt(regr_sxx(mean_area, cagr_yield) * regr_syy(mean_area, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(mean_area, slope) >= 2 AND regr_sxx(mean_area, slope) > 0 AND regr_syy(mean_area, slope) > 0 THEN greatest(least(regr_sxy(mean_area, slope) / sqrt(regr_sxx(mean_area, slope) * regr_syy(mean_area, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(mean_area, mean_share) >= 2 AND regr_sxx(mean_area, mean_share) > 0 AND regr_syy(mean_area, mean_share) > 0 THEN greatest(least(regr_sxy(mean_area, mean_share) / sqrt(regr_sxx(mean_area, mean_share) * regr_syy(mean_area, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(mean_area, mean_area_loss) >= 2 AND regr_sxx(mean_area, mean_area_loss) > 0 AND regr_syy(mean_area, mean_area_loss) > 0 THEN greatest(least(regr_sxy(mean_area, mean_area_loss) / sqrt(regr_sxx(mean_area, mean_area_loss) * regr_syy(mean_area, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(median_yield, mean_quantity) >= 2 AND regr_sxx(median_yield, mean_quantity) > 0 AND regr_syy(median_yield, mean_quantity) > 0 THEN greatest(least(regr_sxy(median_yield, mean_quantity) / sqrt(regr_sxx(median_yield, mean_quantity) * regr_syy(median_yield, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(median_yield, mean_area) >= 2 AND regr_sxx(median_yield, mean_area) > 0 AND regr_syy(median_yield, mean_area) > 0 THEN greatest(least(regr_sxy(median_yield, mean_area) / sqrt(regr_sxx(median_yield, mean_area) * regr_syy(median_yield, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'median_yield' AS feature_b, CASE WHEN count(median_yield) >= 2 AND var_pop(median_yield) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(median_yield, mean_value) >= 2 AND regr_sxx(median_yield, mean_value) > 0 AND regr_syy(median_yield, mean_value) > 0 THEN greatest(least(regr_sxy(median_yield, mean_value) / sqrt(regr_sxx(median_yield, mean_value) * regr_syy(median_yield, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(median_yield, volatility) >= 2 AND regr_sxx(median_yield, volatility) > 0 AND regr_syy(median_yield, volatility) > 0 THEN greatest(least(regr_sxy(median_yield, volatility) / sqrt(regr_sxx(median_yield, volatility) * regr_syy(median_yield, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(median_yield, cagr_quantity) >= 2 AND regr_sxx(median_yield, cagr_quantity) > 0 AND regr_syy(median_yield, cagr_quantity) > 0 THEN greatest(least(regr_sxy(median_yield, cagr_quantity) / sqrt(regr_sxx(median_yield, cagr_quantity) * regr_syy(median_yield, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(median_yield, cagr_yield) >= 2 AND regr_sxx(median_yield, cagr_yield) > 0 AND regr_syy(median_yield, cagr_yield) > 0 THEN greatest(least(regr_sxy(median_yield, cagr_yield) / sqrt(regr_sxx(median_yield, cagr_yield) * regr_syy(median_yield, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(median_yield, slope) >= 2 AND regr_sxx(median_yield, slope) > 0 AND regr_syy(median_yield, slope) > 0 THEN greatest(least(regr_sxy(median_yield, slope) / sqrt(regr_sxx(median_yield, slope) * regr_syy(median_yield, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(median_yield, mean_share) >= 2 AND regr_sxx(median_yield, mean_share) > 0 AND regr_syy(median_yield, mean_share) > 0 THEN greatest(least(regr_sxy(median_yield, mean_share) / sqrt(regr_sxx(median_yield, mean_share) * regr_syy(median_yield, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'median_yield' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(median_yield, mean_area_loss) >= 2 AND regr_sxx(median_yield, mean_area_loss) > 0 AND regr_syy(median_yield, mean_area_loss) > 0 THEN greatest(least(regr_sxy(median_yield, mean_area_loss) / sqrt(regr_sxx(median_yield, mean_area_loss) * regr_syy(median_yield, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(mean_value, mean_quantity) >= 2 AND regr_sxx(mean_value, mean_quantity) > 0 AND regr_syy(mean_value, mean_quantity) > 0 THEN greatest(least(regr_sxy(mean_value, mean_quantity) / sqrt(regr_sxx(mean_value, mean_quantity) * regr_syy(mean_value, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(mean_value, mean_area) >= 2 AND regr_sxx(mean_value, mean_area) > 0 AND regr_syy(mean_value, mean_area) > 0 THEN greatest(least(regr_sxy(mean_value, mean_area) / sqrt(regr_sxx(mean_value, mean_area) * regr_syy(mean_value, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(mean_value, median_yield) >= 2 AND regr_sxx(mean_value, median_yield) > 0 AND regr_syy(mean_value, median_yield) > 0 THEN greatest(least(regr_sxy(mean_value, median_yield) / sqrt(regr_sxx(mean_value, median_yield) * regr_syy(mean_value, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'mean_value' AS feature_b, CASE WHEN count(mean_value) >= 2 AND var_pop(mean_value) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(mean_value, volatility) >= 2 AND regr_sxx(mean_value, volatility) > 0 AND regr_syy(mean_value, volatility) > 0 THEN greatest(least(regr_sxy(mean_value, volatility) / sqrt(regr_sxx(mean_value, volatility) * regr_syy(mean_value, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(mean_value, cagr_quantity) >= 2 AND regr_sxx(mean_value, cagr_quantity) > 0 AND regr_syy(mean_value, cagr_quantity) > 0 THEN greatest(least(regr_sxy(mean_value, cagr_quantity) / sqrt(regr_sxx(mean_value, cagr_quantity) * regr_syy(mean_value, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(mean_value, cagr_yield) >= 2 AND regr_sxx(mean_value, cagr_yield) > 0 AND regr_syy(mean_value, cagr_yield) > 0 THEN greatest(least(regr_sxy(mean_value, cagr_yield) / sqrt(regr_sxx(mean_value, cagr_yield) * regr_syy(mean_value, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(mean_value, slope) >= 2 AND regr_sxx(mean_value, slope) > 0 AND regr_syy(mean_value, slope) > 0 THEN greatest(least(regr_sxy(mean_value, slope) / sqrt(regr_sxx(mean_value, slope) * regr_syy(mean_value, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(mean_value, mean_share) >= 2 AND regr_sxx(mean_value, mean_share) > 0 AND regr_syy(mean_value, mean_share) > 0 THEN greatest(least(regr_sxy(mean_value, mean_share) / sqrt(regr_sxx(mean_value, mean_share) * regr_syy(mean_value, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_value' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(mean_value, mean_area_loss) >= 2 AND regr_sxx(mean_value, mean_area_loss) > 0 AND regr_syy(mean_value, mean_area_loss) > 0 THEN greatest(least(regr_sxy(mean_value, mean_area_loss) / sqrt(regr_sxx(mean_value, mean_area_loss) * regr_syy(mean_value, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(volatility, mean_quantity) >= 2 AND regr_sxx(volatility, mean_quantity) > 0 AND regr_syy(volatility, mean_quantity) > 0 THEN greatest(least(regr_sxy(volatility, mean_quantity) / sqrt(regr_sxx(volatility, mean_quantity) * regr_syy(volatility, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(volatility, mean_area) >= 2 AND regr_sxx(volatility, mean_area) > 0 AND regr_syy(volatility, mean_area) > 0 THEN greatest(least(regr_sxy(volatility, mean_area) / sqrt(regr_sxx(volatility, mean_area) * regr_syy(volatility, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(volatility, median_yield) >= 2 AND regr_sxx(volatility, median_yield) > 0 AND regr_syy(volatility, median_yield) > 0 THEN greatest(least(regr_sxy(volatility, median_yield) / sqrt(regr_sxx(volatility, median_yield) * regr_syy(volatility, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(volatility, mean_value) >= 2 AND regr_sxx(volatility, mean_value) > 0 AND regr_syy(volatility, mean_value) > 0 THEN greatest(least(regr_sxy(volatility, mean_value) / sqrt(regr_sxx(volatility, mean_value) * regr_syy(volatility, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'volatility' AS feature_b, CASE WHEN count(volatility) >= 2 AND var_pop(volatility) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(volatility, cagr_quantity) >= 2 AND regr_sxx(volatility, cagr_quantity) > 0 AND regr_syy(volatility, cagr_quantity) > 0 THEN greatest(least(regr_sxy(volatility, cagr_quantity) / sqrt(regr_sxx(volatility, cagr_quantity) * regr_syy(volatility, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(volatility, cagr_yield) >= 2 AND regr_sxx(volatility, cagr_yield) > 0 AND regr_syy(volatility, cagr_yield) > 0 THEN greatest(least(regr_sxy(volatility, cagr_yield) / sqrt(regr_sxx(volatility, cagr_yield) * regr_syy(volatility, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(volatility, slope) >= 2 AND regr_sxx(volatility, slope) > 0 AND regr_syy(volatility, slope) > 0 THEN greatest(least(regr_sxy(volatility, slope) / sqrt(regr_sxx(volatility, slope) * regr_syy(volatility, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(volatility, mean_share) >= 2 AND regr_sxx(volatility, mean_share) > 0 AND regr_syy(volatility, mean_share) > 0 THEN greatest(least(regr_sxy(volatility, mean_share) / sqrt(regr_sxx(volatility, mean_share) * regr_syy(volatility, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'volatility' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(volatility, mean_area_loss) >= 2 AND regr_sxx(volatility, mean_area_loss) > 0 AND regr_syy(volatility, mean_area_loss) > 0 THEN greatest(least(regr_sxy(volatility, mean_area_loss) / sqrt(regr_sxx(volatility, mean_area_loss) * regr_syy(volatility, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(cagr_quantity, mean_quantity) >= 2 AND regr_sxx(cagr_quantity, mean_quantity) > 0 AND regr_syy(cagr_quantity, mean_quantity) > 0 THEN greatest(least(regr_sxy(cagr_quantity, mean_quantity) / sqrt(regr_sxx(cagr_quantity, mean_quantity) * regr_syy(cagr_quantity, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(cagr_quantity, mean_area) >= 2 AND regr_sxx(cagr_quantity, mean_area) > 0 AND regr_syy(cagr_quantity, mean_area) > 0 THEN greatest(least(regr_sxy(cagr_quantity, mean_area) / sqrt(regr_sxx(cagr_quantity, mean_area) * regr_syy(cagr_quantity, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(cagr_quantity, median_yield) >= 2 AND regr_sxx(cagr_quantity, median_yield) > 0 AND regr_syy(cagr_quantity, median_yield) > 0 THEN greatest(least(regr_sxy(cagr_quantity, median_yield) / sqrt(regr_sxx(cagr_quantity, median_yield) * regr_syy(cagr_quantity, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(cagr_quantity, mean_value) >= 2 AND regr_sxx(cagr_quantity, mean_value) > 0 AND regr_syy(cagr_quantity, mean_value) > 0 THEN greatest(least(regr_sxy(cagr_quantity, mean_value) / sqrt(regr_sxx(cagr_quantity, mean_value) * regr_syy(cagr_quantity, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(cagr_quantity, volatility) >= 2 AND regr_sxx(cagr_quantity, volatility) > 0 AND regr_syy(cagr_quantity, volatility) > 0 THEN greatest(least(regr_sxy(cagr_quantity, volatility) / sqrt(regr_sxx(cagr_quantity, volatility) * regr_syy(cagr_quantity, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN count(cagr_quantity) >= 2 AND var_pop(cagr_quantity) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(cagr_quantity, cagr_yield) >= 2 AND regr_sxx(cagr_quantity, cagr_yield) > 0 AND regr_syy(cagr_quantity, cagr_yield) > 0 THEN greatest(least(regr_sxy(cagr_quantity, cagr_yield) / sqrt(regr_sxx(cagr_quantity, cagr_yield) * regr_syy(cagr_quantity, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(cagr_quantity, slope) >= 2 AND regr_sxx(cagr_quantity, slope) > 0 AND regr_syy(cagr_quantity, slope) > 0 THEN greatest(least(regr_sxy(cagr_quantity, slope) / sqrt(regr_sxx(cagr_quantity, slope) * regr_syy(cagr_quantity, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(cagr_quantity, mean_share) >= 2 AND regr_sxx(cagr_quantity, mean_share) > 0 AND regr_syy(cagr_quantity, mean_share) > 0 THEN greatest(least(regr_sxy(cagr_quantity, mean_share) / sqrt(regr_sxx(cagr_quantity, mean_share) * regr_syy(cagr_quantity, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_quantity' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(cagr_quantity, mean_area_loss) >= 2 AND regr_sxx(cagr_quantity, mean_area_loss) > 0 AND regr_syy(cagr_quantity, mean_area_loss) > 0 THEN greatest(least(regr_sxy(cagr_quantity, mean_area_loss) / sqrt(regr_sxx(cagr_quantity, mean_area_loss) * regr_syy(cagr_quantity, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(cagr_yield, mean_quantity) >= 2 AND regr_sxx(cagr_yield, mean_quantity) > 0 AND regr_syy(cagr_yield, mean_quantity) > 0 THEN greatest(least(regr_sxy(cagr_yield, mean_quantity) / sqrt(regr_sxx(cagr_yield, mean_quantity) * regr_syy(cagr_yield, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(cagr_yield, mean_area) >= 2 AND regr_sxx(cagr_yield, mean_area) > 0 AND regr_syy(cagr_yield, mean_area) > 0 THEN greatest(least(regr_sxy(cagr_yield, mean_area) / sqrt(regr_sxx(cagr_yield, mean_area) * regr_syy(cagr_yield, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(cagr_yield, median_yield) >= 2 AND regr_sxx(cagr_yield, median_yield) > 0 AND regr_syy(cagr_yield, median_yield) > 0 THEN greatest(least(regr_sxy(cagr_yield, median_yield) / sqrt(regr_sxx(cagr_yield, median_yield) * regr_syy(cagr_yield, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(cagr_yield, mean_value) >= 2 AND regr_sxx(cagr_yield, mean_value) > 0 AND regr_syy(cagr_yield, mean_value) > 0 THEN greatest(least(regr_sxy(cagr_yield, mean_value) / sqrt(regr_sxx(cagr_yield, mean_value) * regr_syy(cagr_yield, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(cagr_yield, volatility) >= 2 AND regr_sxx(cagr_yield, volatility) > 0 AND regr_syy(cagr_yield, volatility) > 0 THEN greatest(least(regr_sxy(cagr_yield, volatility) / sqrt(regr_sxx(cagr_yield, volatility) * regr_syy(cagr_yield, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(cagr_yield, cagr_quantity) >= 2 AND regr_sxx(cagr_yield, cagr_quantity) > 0 AND regr_syy(cagr_yield, cagr_quantity) > 0 THEN greatest(least(regr_sxy(cagr_yield, cagr_quantity) / sqrt(regr_sxx(cagr_yield, cagr_quantity) * regr_syy(cagr_yield, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN count(cagr_yield) >= 2 AND var_pop(cagr_yield) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(cagr_yield, slope) >= 2 AND regr_sxx(cagr_yield, slope) > 0 AND regr_syy(cagr_yield, slope) > 0 THEN greatest(least(regr_sxy(cagr_yield, slope) / sqrt(regr_sxx(cagr_yield, slope) * regr_syy(cagr_yield, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(cagr_yield, mean_share) >= 2 AND regr_sxx(cagr_yield, mean_share) > 0 AND regr_syy(cagr_yield, mean_share) > 0 THEN greatest(least(regr_sxy(cagr_yield, mean_share) / sqrt(regr_sxx(cagr_yield, mean_share) * regr_syy(cagr_yield, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'cagr_yield' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(cagr_yield, mean_area_loss) >= 2 AND regr_sxx(cagr_yield, mean_area_loss) > 0 AND regr_syy(cagr_yield, mean_area_loss) > 0 THEN greatest(least(regr_sxy(cagr_yield, mean_area_loss) / sqrt(regr_sxx(cagr_yield, mean_area_loss) * regr_syy(cagr_yield, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(slope, mean_quantity) >= 2 AND regr_sxx(slope, mean_quantity) > 0 AND regr_syy(slope, mean_quantity) > 0 THEN greatest(least(regr_sxy(slope, mean_quantity) / sqrt(regr_sxx(slope, mean_quantity) * regr_syy(slope, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(slope, mean_area) >= 2 AND regr_sxx(slope, mean_area) > 0 AND regr_syy(slope, mean_area) > 0 THEN greatest(least(regr_sxy(slope, mean_area) / sqrt(regr_sxx(slope, mean_area) * regr_syy(slope, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(slope, median_yield) >= 2 AND regr_sxx(slope, median_yield) > 0 AND regr_syy(slope, median_yield) > 0 THEN greatest(least(regr_sxy(slope, median_yield) / sqrt(regr_sxx(slope, median_yield) * regr_syy(slope, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(slope, mean_value) >= 2 AND regr_sxx(slope, mean_value) > 0 AND regr_syy(slope, mean_value) > 0 THEN greatest(least(regr_sxy(slope, mean_value) / sqrt(regr_sxx(slope, mean_value) * regr_syy(slope, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(slope, volatility) >= 2 AND regr_sxx(slope, volatility) > 0 AND regr_syy(slope, volatility) > 0 THEN greatest(least(regr_sxy(slope, volatility) / sqrt(regr_sxx(slope, volatility) * regr_syy(slope, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(slope, cagr_quantity) >= 2 AND regr_sxx(slope, cagr_quantity) > 0 AND regr_syy(slope, cagr_quantity) > 0 THEN greatest(least(regr_sxy(slope, cagr_quantity) / sqrt(regr_sxx(slope, cagr_quantity) * regr_syy(slope, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(slope, cagr_yield) >= 2 AND regr_sxx(slope, cagr_yield) > 0 AND regr_syy(slope, cagr_yield) > 0 THEN greatest(least(regr_sxy(slope, cagr_yield) / sqrt(regr_sxx(slope, cagr_yield) * regr_syy(slope, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'slope' AS feature_b, CASE WHEN count(slope) >= 2 AND var_pop(slope) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(slope, mean_share) >= 2 AND regr_sxx(slope, mean_share) > 0 AND regr_syy(slope, mean_share) > 0 THEN greatest(least(regr_sxy(slope, mean_share) / sqrt(regr_sxx(slope, mean_share) * regr_syy(slope, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'slope' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(slope, mean_area_loss) >= 2 AND regr_sxx(slope, mean_area_loss) > 0 AND regr_syy(slope, mean_area_loss) > 0 THEN greatest(least(regr_sxy(slope, mean_area_loss) / sqrt(regr_sxx(slope, mean_area_loss) * regr_syy(slope, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(mean_share, mean_quantity) >= 2 AND regr_sxx(mean_share, mean_quantity) > 0 AND regr_syy(mean_share, mean_quantity) > 0 THEN greatest(least(regr_sxy(mean_share, mean_quantity) / sqrt(regr_sxx(mean_share, mean_quantity) * regr_syy(mean_share, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(mean_share, mean_area) >= 2 AND regr_sxx(mean_share, mean_area) > 0 AND regr_syy(mean_share, mean_area) > 0 THEN greatest(least(regr_sxy(mean_share, mean_area) / sqrt(regr_sxx(mean_share, mean_area) * regr_syy(mean_share, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(mean_share, median_yield) >= 2 AND regr_sxx(mean_share, median_yield) > 0 AND regr_syy(mean_share, median_yield) > 0 THEN greatest(least(regr_sxy(mean_share, median_yield) / sqrt(regr_sxx(mean_share, median_yield) * regr_syy(mean_share, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(mean_share, mean_value) >= 2 AND regr_sxx(mean_share, mean_value) > 0 AND regr_syy(mean_share, mean_value) > 0 THEN greatest(least(regr_sxy(mean_share, mean_value) / sqrt(regr_sxx(mean_share, mean_value) * regr_syy(mean_share, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(mean_share, volatility) >= 2 AND regr_sxx(mean_share, volatility) > 0 AND regr_syy(mean_share, volatility) > 0 THEN greatest(least(regr_sxy(mean_share, volatility) / sqrt(regr_sxx(mean_share, volatility) * regr_syy(mean_share, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(mean_share, cagr_quantity) >= 2 AND regr_sxx(mean_share, cagr_quantity) > 0 AND regr_syy(mean_share, cagr_quantity) > 0 THEN greatest(least(regr_sxy(mean_share, cagr_quantity) / sqrt(regr_sxx(mean_share, cagr_quantity) * regr_syy(mean_share, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(mean_share, cagr_yield) >= 2 AND regr_sxx(mean_share, cagr_yield) > 0 AND regr_syy(mean_share, cagr_yield) > 0 THEN greatest(least(regr_sxy(mean_share, cagr_yield) / sqrt(regr_sxx(mean_share, cagr_yield) * regr_syy(mean_share, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(mean_share, slope) >= 2 AND regr_sxx(mean_share, slope) > 0 AND regr_syy(mean_share, slope) > 0 THEN greatest(least(regr_sxy(mean_share, slope) / sqrt(regr_sxx(mean_share, slope) * regr_syy(mean_share, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'mean_share' AS feature_b, CASE WHEN count(mean_share) >= 2 AND var_pop(mean_share) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_share' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN regr_count(mean_share, mean_area_loss) >= 2 AND regr_sxx(mean_share, mean_area_loss) > 0 AND regr_syy(mean_share, mean_area_loss) > 0 THEN greatest(least(regr_sxy(mean_share, mean_area_loss) / sqrt(regr_sxx(mean_share, mean_area_loss) * regr_syy(mean_share, mean_area_loss)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'mean_quantity' AS feature_b, CASE WHEN regr_count(mean_area_loss, mean_quantity) >= 2 AND regr_sxx(mean_area_loss, mean_quantity) > 0 AND regr_syy(mean_area_loss, mean_quantity) > 0 THEN greatest(least(regr_sxy(mean_area_loss, mean_quantity) / sqrt(regr_sxx(mean_area_loss, mean_quantity) * regr_syy(mean_area_loss, mean_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'mean_area' AS feature_b, CASE WHEN regr_count(mean_area_loss, mean_area) >= 2 AND regr_sxx(mean_area_loss, mean_area) > 0 AND regr_syy(mean_area_loss, mean_area) > 0 THEN greatest(least(regr_sxy(mean_area_loss, mean_area) / sqrt(regr_sxx(mean_area_loss, mean_area) * regr_syy(mean_area_loss, mean_area)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'median_yield' AS feature_b, CASE WHEN regr_count(mean_area_loss, median_yield) >= 2 AND regr_sxx(mean_area_loss, median_yield) > 0 AND regr_syy(mean_area_loss, median_yield) > 0 THEN greatest(least(regr_sxy(mean_area_loss, median_yield) / sqrt(regr_sxx(mean_area_loss, median_yield) * regr_syy(mean_area_loss, median_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'mean_value' AS feature_b, CASE WHEN regr_count(mean_area_loss, mean_value) >= 2 AND regr_sxx(mean_area_loss, mean_value) > 0 AND regr_syy(mean_area_loss, mean_value) > 0 THEN greatest(least(regr_sxy(mean_area_loss, mean_value) / sqrt(regr_sxx(mean_area_loss, mean_value) * regr_syy(mean_area_loss, mean_value)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'volatility' AS feature_b, CASE WHEN regr_count(mean_area_loss, volatility) >= 2 AND regr_sxx(mean_area_loss, volatility) > 0 AND regr_syy(mean_area_loss, volatility) > 0 THEN greatest(least(regr_sxy(mean_area_loss, volatility) / sqrt(regr_sxx(mean_area_loss, volatility) * regr_syy(mean_area_loss, volatility)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'cagr_quantity' AS feature_b, CASE WHEN regr_count(mean_area_loss, cagr_quantity) >= 2 AND regr_sxx(mean_area_loss, cagr_quantity) > 0 AND regr_syy(mean_area_loss, cagr_quantity) > 0 THEN greatest(least(regr_sxy(mean_area_loss, cagr_quantity) / sqrt(regr_sxx(mean_area_loss, cagr_quantity) * regr_syy(mean_area_loss, cagr_quantity)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'cagr_yield' AS feature_b, CASE WHEN regr_count(mean_area_loss, cagr_yield) >= 2 AND regr_sxx(mean_area_loss, cagr_yield) > 0 AND regr_syy(mean_area_loss, cagr_yield) > 0 THEN greatest(least(regr_sxy(mean_area_loss, cagr_yield) / sqrt(regr_sxx(mean_area_loss, cagr_yield) * regr_syy(mean_area_loss, cagr_yield)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'slope' AS feature_b, CASE WHEN regr_count(mean_area_loss, slope) >= 2 AND regr_sxx(mean_area_loss, slope) > 0 AND regr_syy(mean_area_loss, slope) > 0 THEN greatest(least(regr_sxy(mean_area_loss, slope) / sqrt(regr_sxx(mean_area_loss, slope) * regr_syy(mean_area_loss, slope)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'mean_share' AS feature_b, CASE WHEN regr_count(mean_area_loss, mean_share) >= 2 AND regr_sxx(mean_area_loss, mean_share) > 0 AND regr_syy(mean_area_loss, mean_share) > 0 THEN greatest(least(regr_sxy(mean_area_loss, mean_share) / sqrt(regr_sxx(mean_area_loss, mean_share) * regr_syy(mean_area_loss, mean_share)), 1.0), -1.0) END AS r FROM build_features GROUP BY product
UNION ALL SELECT product, 'mean_area_loss' AS feature_a, 'mean_area_loss' AS feature_b, CASE WHEN count(mean_area_loss) >= 2 AND var_pop(mean_area_loss) > 0 THEN 1.0 END AS r FROM build_features GROUP BY product
