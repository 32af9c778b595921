-- Content of each conversation's last message.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, msg_id DESC) AS r FROM m)
      WHERE r = 1)
SELECT conv_id, content AS answer, role AS last_role FROM l
