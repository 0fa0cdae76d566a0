"""Batch ETL jobs. Each takes its input and output locations as arguments and is idempotent, so
it can be rerun after a failure without losing or duplicating rows."""
