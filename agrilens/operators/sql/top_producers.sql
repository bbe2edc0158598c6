-- First 10 rows of the quantity ranking of every (product, year).
SELECT * FROM production_ranking WHERE position <= 10
