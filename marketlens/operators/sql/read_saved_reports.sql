WITH r AS (
  SELECT system_report_id, report_name, report_file,
         CASE WHEN json_valid(report_file) THEN json_type(report_file) END AS t
  FROM saved_reports)
SELECT system_report_id, report_name, 'array' AS shape, CAST(i AS INTEGER) AS position,
       json_extract(report_file, '$[' || i || ']')::VARCHAR AS element
FROM r, range(CASE WHEN t = 'ARRAY' THEN CAST(json_array_length(report_file) AS BIGINT) ELSE 0 END) AS g(i)
WHERE t = 'ARRAY'
UNION ALL
SELECT system_report_id, report_name, 'array', NULL, NULL FROM r
WHERE t = 'ARRAY' AND json_array_length(CASE WHEN t = 'ARRAY' THEN report_file ELSE '[]' END) = 0
UNION ALL
SELECT system_report_id, report_name, 'object', NULL, report_file FROM r WHERE t = 'OBJECT'
UNION ALL
SELECT system_report_id, report_name, 'invalid', NULL, NULL FROM r
WHERE t IS NULL OR t NOT IN ('ARRAY', 'OBJECT')
