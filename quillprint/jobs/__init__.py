"""End-to-end batch jobs that read input files and write results.

Each job writes to fixed paths in its output directory, overwriting any complete or partial output
that a previous run left at those paths.
"""
