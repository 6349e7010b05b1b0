SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender, birth_date, create_date FROM dim_customers
