WITH l AS (
  SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(UnitPrice, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_clean
  FROM invoice_lines_raw GROUP BY source_file
)
SELECT f.file_name, f.source_system,
  (epoch_us(f.arrived_at) - epoch_us(f.period_end)) / 3600000000.0 AS delay_hours,
  (epoch_us(f.arrived_at) - epoch_us(f.period_end)) / 3600000000.0 > 48 AS late,
  coalesce(l.n_lines, 0)::BIGINT AS n_lines, coalesce(l.n_clean, 0)::BIGINT AS n_clean,
  (coalesce(l.n_lines, 0) - coalesce(l.n_clean, 0))::BIGINT AS n_dropped
FROM invoice_files f LEFT JOIN l ON l.source_file = f.file_name
