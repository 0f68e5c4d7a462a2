"""Structured Streaming jobs that update tables incrementally as files arrive.

Records can arrive months late and results must be exact, so these jobs do not use watermarks.
"""
