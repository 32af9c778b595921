-- Continue when the last message carries tool calls.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, msg_id DESC) AS r FROM m)
      WHERE r = 1)
SELECT conv_id, CASE WHEN coalesce(len(tool_calls), 0) > 0 THEN 'continue' ELSE 'end' END AS route,
       role AS last_role
FROM l
