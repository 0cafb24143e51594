"""Readers that produce the bronze trade table: stored feeds, landing CSV files, workbooks and databases."""
