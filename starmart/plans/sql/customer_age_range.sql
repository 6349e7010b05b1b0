SELECT min(birth_date) AS oldest_birth_date, CAST(2026 - year(min(birth_date)) AS BIGINT) AS oldest_age, max(birth_date) AS youngest_birth_date, CAST(2026 - year(max(birth_date)) AS BIGINT) AS youngest_age FROM dim_customers
