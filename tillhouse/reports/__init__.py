"""Reports on revenue, products, customers, geography and traffic."""
