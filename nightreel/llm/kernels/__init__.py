"""Per-task kernels for one bounded batch, block or tile. Spark handles distribution and joins."""
