"""Loan portfolio reports: the daily risk snapshot and month-over-month changes."""
