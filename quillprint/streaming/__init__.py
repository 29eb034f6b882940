"""Structured Streaming jobs for incoming CSV files and deliveries.

Each job stores its checkpoint and results in its output directory. When restarted with the same
directory, it resumes from the checkpoint without losing or duplicating data.
"""
