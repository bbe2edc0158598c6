-- Per product: means of quantity, planted area and yield, rounded half to even.
SELECT product,
       round_even(avg(quantity), 2) AS mean_quantity,
       round_even(avg(planted_area), 2) AS mean_planted_area,
       round_even(avg(yield_rate), 2) AS mean_yield
FROM build_panel GROUP BY product
