SELECT layer, check_type, count(*) AS checks, count(*) FILTER (status = 'pass') AS passed,
       count(*) FILTER (status = 'warn') AS warned, count(*) FILTER (status = 'error') AS errored,
       sum(failures)::BIGINT AS failures
FROM check_outcomes
GROUP BY 1, 2
