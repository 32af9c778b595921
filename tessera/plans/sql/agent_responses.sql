-- Messages after the last user message, per conversation that has one.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages),
u AS (SELECT conv_id, max({'t': turn, 'm': msg_id}) AS lu FROM m WHERE role = 'user' GROUP BY conv_id),
a AS (SELECT m.* FROM m JOIN u USING (conv_id) WHERE {'t': m.turn, 'm': m.msg_id} > u.lu)
SELECT u.conv_id,
       coalesce(list({'turn': a.turn, 'role': a.role, 'content': a.content,
                      'n_tool_calls': CAST(coalesce(len(a.tool_calls), 0) AS INTEGER)}
                     ORDER BY a.turn, a.msg_id) FILTER (WHERE a.msg_id IS NOT NULL), []) AS response,
       CAST(count(a.msg_id) AS INTEGER) AS n_messages
FROM u LEFT JOIN a USING (conv_id) GROUP BY u.conv_id
