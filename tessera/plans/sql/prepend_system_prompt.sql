-- Request lists with the system prompt placed first.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages)
SELECT conv_id,
       list_concat([{'role': 'system', 'content': 'You are a portfolio assistant. Use the tools for every figure.'}],
                   list({'role': role, 'content': content} ORDER BY turn, msg_id)) AS messages,
       CAST(count(*) + 1 AS INTEGER) AS n_messages
FROM m GROUP BY conv_id
