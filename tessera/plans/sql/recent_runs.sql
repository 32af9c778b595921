-- Ten newest runs per experiment whose latest scenario is not empty.
WITH p AS (
  SELECT run_id, value AS scenario FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, value DESC) AS r
    FROM run_params) WHERE r = 1 AND key = 'scenario' AND value <> '')
SELECT experiment_id, CAST(r AS INTEGER) AS rank, run_id, run_name, scenario, start_time FROM (
  SELECT ru.*, p.scenario,
         row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, ru.run_id) AS r
  FROM runs ru JOIN p USING (run_id)) WHERE r <= 10
