SELECT *, (SELECT count(*) FROM order_lines WHERE order_date = date_day) AS order_lines
FROM calendar_days
