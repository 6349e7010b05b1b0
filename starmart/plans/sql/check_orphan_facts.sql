SELECT *, customer_key IS NULL AS missing_customer, product_key IS NULL AS missing_product FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL
