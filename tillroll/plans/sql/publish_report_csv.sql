-- uses: products_by_revenue
SELECT stock_code, revenue::DECIMAL(38,2)::VARCHAR AS revenue, description FROM products_by_revenue
