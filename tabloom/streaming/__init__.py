"""Structured Streaming jobs that process a table's files incrementally.

Each job processes all available data and stops or, if ``seconds`` is set, keeps running for that duration.
Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""
