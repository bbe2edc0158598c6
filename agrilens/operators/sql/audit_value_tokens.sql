-- Distinct raw value texts that are not plain unsigned numbers, with cell and file counts.
SELECT V AS token, count(*)::BIGINT AS cells, count(DISTINCT file)::BIGINT AS files
FROM survey_cells
WHERE pos > 0 AND V IS NOT NULL AND NOT regexp_full_match(regexp_replace(V, '^([^.]*)\.', '\1'), '[0-9]+')
GROUP BY V
