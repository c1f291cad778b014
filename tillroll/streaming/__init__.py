"""Structured Streaming jobs.

Each job consumes new files from an input table, incrementally updates a stored table and returns
it. Data collection can resume and figures can be restated years later, so there are no watermarks:
late rows are never dropped, and results do not depend on arrival order or batch size. Rerunning a
job with the same ``output_dir`` resumes where it stopped.
"""
