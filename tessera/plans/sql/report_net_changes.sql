-- Net effect of each changed report key's last change.
WITH c AS (SELECT DISTINCT * FROM report_changes WHERE change_type <> 'update_preimage'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY commit_version DESC, commit_ts DESC,
                                                   change_type DESC) AS r FROM c) WHERE r = 1),
e AS (SELECT DISTINCT doc_id FROM earnings_reports),
k AS (SELECT l.*, e.doc_id IS NOT NULL AS ex FROM l LEFT JOIN e USING (doc_id))
SELECT doc_id, CASE WHEN change_type = 'delete' THEN 'deleted' WHEN ex THEN 'updated' ELSE 'inserted' END AS change_type,
       CASE WHEN change_type <> 'delete' THEN ticker END AS ticker,
       CASE WHEN change_type <> 'delete' THEN company END AS company,
       CASE WHEN change_type <> 'delete' THEN report_date END AS report_date,
       CASE WHEN change_type <> 'delete' THEN indexed_doc END AS indexed_doc,
       commit_version
FROM k WHERE NOT (change_type = 'delete' AND NOT ex)
