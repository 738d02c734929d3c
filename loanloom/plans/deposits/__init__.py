"""Term deposit balances, interest and maturities."""
