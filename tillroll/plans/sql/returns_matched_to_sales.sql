WITH returned AS (
  SELECT row_number() OVER () AS id, * FROM clean_lines WHERE is_return
), latest AS (
  SELECT r.id, max(s.invoice_ts) AS sale_ts, arg_max(s.invoice_no, s.invoice_ts) AS any_invoice
  FROM returned r JOIN sales s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_ts <= r.invoice_ts
  GROUP BY r.id
)
SELECT r.invoice_no, r.customer_id, r.stock_code, r.invoice_ts, r.quantity, r.amount, l.sale_ts,
  (SELECT min(s.invoice_no) FROM sales s WHERE s.customer_id = r.customer_id AND s.stock_code = r.stock_code
     AND s.invoice_ts = l.sale_ts) AS sale_invoice_no,
  (r.invoice_ts::DATE - l.sale_ts::DATE)::INTEGER AS days_since_sale
FROM returned r LEFT JOIN latest l ON l.id = r.id
