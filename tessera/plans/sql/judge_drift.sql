-- Weekly pass rates, each beside that of the calendar week before.
WITH v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
w AS (SELECT name, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) FILTER (WHERE value = 'yes') AS passed,
             count(*) FILTER (WHERE value = 'no') AS failed FROM v GROUP BY 1, 2),
r AS (SELECT *, passed / nullif(passed + failed, 0) AS pass_rate FROM w)
SELECT r.*, r.pass_rate - b.pass_rate AS change
FROM r LEFT JOIN r b ON b.name = r.name AND b.week_start = r.week_start - 7
