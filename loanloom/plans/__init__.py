"""Batch jobs and reports, one package per area of the business.

An entry point takes a session and the source tables. One that stores something also takes an
output folder. The ``sql`` folder of each area states its results again in plain SQL.
"""
