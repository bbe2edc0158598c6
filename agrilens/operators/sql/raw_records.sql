-- Archived records plus records of 'ok' landed files.
SELECT file, pos, product, NC, NN, MC, MN, V, D1C, D1N, D2C, D2N, D3C, D3N, D4C, D4N FROM survey_cells
UNION ALL
SELECT * FROM landed_records
