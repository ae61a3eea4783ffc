"""Reports on sales, items, customers and the market, computed from staged rows."""
