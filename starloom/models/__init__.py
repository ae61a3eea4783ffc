"""Machine learning models. A fitted model is stored as a small table, and scoring is a plain column expression."""
