-- uses: answer_summary
SELECT 1 AS line_no, 'Invoice line summary' AS text
UNION ALL SELECT 2, repeat('=', 60)
UNION ALL SELECT 3, ''
UNION ALL SELECT question + 3, question || '. ' || label || ': ' || value FROM answer_summary
