WITH names AS (
  SELECT source_file AS file_name FROM invoice_lines_raw UNION SELECT file_name FROM invoice_files UNION SELECT file_name FROM file_controls
), counted AS (
  SELECT file_name, (SELECT count(*) FROM invoice_lines_raw l WHERE l.source_file = n.file_name) AS n_lines,
    (SELECT max(lines_sent) FROM file_controls c WHERE c.file_name = n.file_name) AS lines_sent,
    EXISTS (SELECT 1 FROM invoice_files f WHERE f.file_name = n.file_name) AS listed
  FROM names n
)
SELECT file_name, lines_sent, n_lines, lines_sent - n_lines AS lines_missing,
  CASE WHEN NOT listed AND n_lines = 0 THEN 'not delivered' WHEN lines_sent IS NULL THEN 'unannounced'
       WHEN n_lines < lines_sent THEN 'incomplete' WHEN n_lines > lines_sent THEN 'surplus' ELSE 'complete' END AS status
FROM counted
