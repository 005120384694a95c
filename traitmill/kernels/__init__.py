"""NumPy kernels that run within a single Spark task on a bounded subset of the rows."""
