-- Per product: mean and max volatility and loss, passing rows (default ranges) and all rows.
SELECT product, avg(volatility) AS mean_volatility, max(volatility) AS max_volatility,
       avg(mean_area_loss) AS mean_loss, max(mean_area_loss) AS max_loss,
       count(*) FILTER (WHERE volatility >= 0 AND mean_area_loss >= 0)::BIGINT AS passing, count(*)::BIGINT AS total
FROM risk_inputs GROUP BY product
