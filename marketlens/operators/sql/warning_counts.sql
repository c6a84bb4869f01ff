WITH w AS (
  SELECT trim(json_extract_string(report_file, '$.user_id')) AS uid FROM saved_reports
  WHERE report_name = 'Warning Report' AND json_valid(report_file)
    AND json_type(report_file) = 'OBJECT')
SELECT CAST(uid AS BIGINT) AS user_id, COUNT(*) AS warnings FROM w
WHERE regexp_full_match(uid, '-?[0-9]+') GROUP BY 1
