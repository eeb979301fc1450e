SELECT * FROM wide_sales WHERE price_usd > 0
