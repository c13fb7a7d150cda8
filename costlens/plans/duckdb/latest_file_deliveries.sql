SELECT file_name, line_no, line_id, arrived_at, body
FROM landing_lines
WHERE (file_name, arrived_at) IN (SELECT (file_name, MAX(arrived_at)) FROM landing_lines GROUP BY file_name)
