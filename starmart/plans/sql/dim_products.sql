SELECT product_key, product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date FROM dim_products
