-- uses: deduplicated_deliveries
WITH booked AS (
  SELECT greatest(l.year_month, strftime(f.arrived_at - INTERVAL 10 DAY, '%Y-%m')) AS booked_month, l.*
  FROM clean_lines l LEFT JOIN invoice_files f ON f.file_name = l.source_file
  WHERE l.source_file IN (SELECT source_file FROM deduplicated_deliveries)
)
SELECT booked_month, year_month AS sales_month,
  coalesce(sum(amount) FILTER (quantity > 0), 0)::DOUBLE AS revenue,
  coalesce(-sum(amount) FILTER (is_return), 0)::DOUBLE AS returned,
  count(*) AS n_lines
FROM booked GROUP BY ALL
