-- Ten newest traces per experiment.
SELECT experiment_id, CAST(r AS INTEGER) AS rank, trace_id, timestamp_ms, state FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY timestamp_ms DESC, trace_id) AS r
  FROM traces) WHERE r <= 10
