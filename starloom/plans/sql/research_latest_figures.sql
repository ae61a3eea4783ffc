SELECT * FROM market_figures
