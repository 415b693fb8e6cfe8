"""Data-quality checks and review workflows for linear-referenced road networks, on Spark."""
