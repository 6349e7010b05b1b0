SELECT * FROM product_report
