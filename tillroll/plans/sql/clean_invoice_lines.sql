-- Clean invoice lines: the eleven-column fact table, in DuckDB SQL over invoice_lines_raw.
-- Numbers are plain decimal text with optional sign, point and exponent; dates are read
-- month first as M/d/yyyy H:mm, else as yyyy-MM-dd HH:mm:ss; a line without a readable
-- price is dropped. The delivered file name is carried along as a last column.
WITH parsed AS (
  SELECT
    InvoiceNo, StockCode, Description, Country, CustomerID, source_file,
    CASE WHEN regexp_full_match(Quantity, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q_num,
    CASE WHEN regexp_full_match(UnitPrice, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})')
         THEN try_strptime(
           printf('%04d-%02d-%02d %02d:%02d:00',
             regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3)::INT,
             regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1)::INT,
             regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2)::INT,
             regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4)::INT,
             regexp_extract(InvoiceDate, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5)::INT),
           '%Y-%m-%d %H:%M:%S') END AS ts_slash,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS ts_iso
  FROM invoice_lines_raw
), typed AS (
  SELECT
    InvoiceNo AS invoice_no,
    StockCode AS stock_code,
    Description AS description,
    CASE WHEN q_num > -2147483649.0 AND q_num < 2147483648.0 THEN trunc(q_num)::INTEGER END AS quantity,
    coalesce(ts_slash, ts_iso)::TIMESTAMP AS invoice_ts,
    unit_price,
    CASE WHEN suffix(CustomerID, '.0') THEN left(CustomerID, length(CustomerID) - 2) ELSE CustomerID END AS customer_id,
    Country AS country,
    source_file
  FROM parsed
  WHERE unit_price IS NOT NULL
)
SELECT
  invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
  -- Two-place rounding, half away from zero, of the double product's shortest decimal form.
  TRY_CAST(round(TRY_CAST(TRY_CAST(quantity::DOUBLE * unit_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(18,2)) AS amount,
  strftime(invoice_ts, '%Y-%m') AS year_month,
  coalesce(quantity < 0, false) AS is_return,
  source_file
FROM typed
