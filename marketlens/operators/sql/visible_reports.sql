WITH r AS (
  SELECT system_report_id, report_name, report_date,
         CASE WHEN json_valid(report_file) AND json_type(report_file) = 'OBJECT'
              THEN json_extract_string(report_file, '$.username') END AS addressee
  FROM saved_reports)
SELECT system_report_id, NULL::BIGINT AS viewer_id, report_name, report_date FROM r
WHERE addressee IS NULL OR addressee = ''
UNION ALL
SELECT r.system_report_id, a.user_id, r.report_name, r.report_date
FROM r JOIN accounts a ON lower(rtrim(a.username)) = lower(rtrim(r.addressee))
WHERE r.addressee <> ''
