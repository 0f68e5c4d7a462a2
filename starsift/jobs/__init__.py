"""Batch jobs: read an input, transform it, report on it and publish the output."""
