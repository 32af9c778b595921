-- One chunk per distinct assistant or tool message.
SELECT conv_id, turn, msg_id, role, content AS delta
FROM (SELECT DISTINCT ON (msg_id) * FROM messages) WHERE role IN ('assistant', 'tool')
