"""Structured Streaming versions of cleaning, ingest and the running reports.

Sources are folders that files land in; every query keeps its progress in a
checkpoint folder, so a stopped query resumes where it left off and each file
is processed exactly once.
"""
