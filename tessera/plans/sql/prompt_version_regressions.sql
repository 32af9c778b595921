-- Two-proportion test of each judge's pass rate against the version before.
WITH used AS (SELECT p.run_id, arg_max(p.value, (p.logged_at, p.value)) AS version, any_value(r.start_time) AS start_time
              FROM run_params p JOIN runs r USING (run_id) WHERE key = 'prompt_version' GROUP BY p.run_id),
begun AS (SELECT version, min(start_time) AS begun FROM used GROUP BY version),
latest AS (SELECT trace_id, name, arg_max(coalesce(value, ''), (created_at, assessment_id)) AS value
           FROM assessments WHERE source_type = 'LLM_JUDGE' GROUP BY ALL),
rates AS (SELECT l.name AS judge, u.version, b.begun, count(*) AS n, count(*) FILTER (WHERE value = 'yes') AS k
          FROM latest l JOIN traces t USING (trace_id) JOIN used u ON u.run_id = t.run_id JOIN begun b ON b.version = u.version
          WHERE value IN ('yes', 'no') GROUP BY ALL),
pairs AS (SELECT *, lag(version) OVER o AS previous_version, lag(n) OVER o AS m, lag(k) OVER o AS j
          FROM rates WINDOW o AS (PARTITION BY judge ORDER BY begun, version)),
tested AS (SELECT *, k / n - j / m AS change, (k + j) / (n + m) AS p FROM pairs),
scored AS (SELECT *, CASE WHEN p > 0 AND p < 1 THEN change / sqrt(p * (1 - p) * (1 / n + 1 / m)) END AS z FROM tested)
SELECT judge, version, n, k / n AS pass_rate, previous_version, change, z, coalesce(z < -1.96, false) AS regressed FROM scored
