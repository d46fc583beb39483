SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, amount, year_month, is_return FROM sales WHERE country IS NOT NULL AND country <> 'United Kingdom'
