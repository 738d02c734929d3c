"""Member contact details, loan balances and deposit balances."""
