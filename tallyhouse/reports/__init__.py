"""Reports on sales, profit, products and the sales force."""
