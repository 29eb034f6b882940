"""Row-level building blocks: column expressions and NumPy views of vector batches."""
