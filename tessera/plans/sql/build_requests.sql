-- Ordered (role, content) request list per conversation.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages)
SELECT conv_id, list({'role': role, 'content': content} ORDER BY turn, msg_id) AS messages,
       CAST(count(*) AS INTEGER) AS n_messages
FROM m GROUP BY conv_id
