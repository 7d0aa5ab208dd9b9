"""Read source tables and write job outputs on any file system accessible to Spark."""
