-- First 200 characters of the response plus an ellipsis when longer.
SELECT trace_id, CASE WHEN length(response) > 200 THEN substring(response, 1, 200) || '...' ELSE response END AS preview
FROM traces
