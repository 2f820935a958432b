"""Column expressions for money, dates, stays and strict string parsing."""
