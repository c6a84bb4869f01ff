WITH w AS (
  SELECT system_report_id, report_date, trim(json_extract_string(report_file, '$.user_id')) AS uid,
         json_exists(report_file, '$.product_id') AS is_product
  FROM saved_reports
  WHERE report_name = 'Warning Report' AND json_valid(report_file) AND json_type(report_file) = 'OBJECT'),
v AS (SELECT CAST(uid AS BIGINT) AS user_id, system_report_id, report_date, is_product
      FROM w WHERE regexp_full_match(uid, '-?[0-9]+')),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY user_id ORDER BY report_date, system_report_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM v)
SELECT DISTINCT ON (user_id) user_id, system_report_id AS blocked_report_id, report_date AS blocked_at,
       n AS warnings
FROM r WHERE NOT is_product AND n >= 3
ORDER BY user_id, report_date, system_report_id
