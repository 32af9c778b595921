-- Each run with its latest parameter values.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, value DESC) AS r
                          FROM run_params) WHERE r = 1),
m AS (SELECT run_id, map_from_entries(list({'k': key, 'v': value})) AS params FROM p GROUP BY run_id)
SELECT r.run_id, r.experiment_id, r.run_name, r.start_time, coalesce(m.params, MAP {}) AS params
FROM runs r LEFT JOIN m USING (run_id)
