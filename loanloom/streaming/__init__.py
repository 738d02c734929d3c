"""Structured Streaming versions of the jobs, for source tables that continuously receive files.

Each entry point processes the available files and returns its stored result. When rerun with the
same output directory, it resumes from its checkpoint without losing or duplicating data.
Non-streaming tables are read as of the start of the job.
"""
