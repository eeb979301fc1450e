-- The model dim_date.
SELECT strftime(d, '%Y%m%d') AS date_key, d::DATE AS date_day,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
       monthname(d) AS month_name, dayname(d) AS day_name,
       dayofweek(d)::INT + 1 AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (d)
