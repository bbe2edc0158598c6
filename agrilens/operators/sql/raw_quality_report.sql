-- Per product and variable code: raw value cells by class.
SELECT product, D2C AS variable_code, count(*)::BIGINT AS cells,
       count(DISTINCT (file, pos))::BIGINT AS distinct_cells,
       count(*) FILTER (WHERE V = '-')::BIGINT AS dash,
       count(*) FILTER (WHERE V IN ('..', '...', 'X', 'x'))::BIGINT AS suppressed,
       count(*) FILTER (WHERE V IS NOT NULL AND V NOT IN ('-', '..', '...', 'X', 'x')
                        AND NOT regexp_full_match(V, '-?[0-9]+(\.[0-9]+)?'))::BIGINT AS unparseable,
       count(*) FILTER (WHERE V IS NULL)::BIGINT AS missing
FROM survey_cells WHERE pos > 0 GROUP BY product, D2C
