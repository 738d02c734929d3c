"""Manually maintained workbooks of goals, managers and projections."""
