"""Reports on sales, customers, products, returns and invoices."""
