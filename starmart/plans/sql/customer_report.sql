SELECT * FROM customer_report
