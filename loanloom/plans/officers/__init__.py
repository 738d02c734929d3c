"""Loan officer report eligibility, sales and rankings."""
