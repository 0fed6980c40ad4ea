"""The lake's jobs and reports. Each public job takes (spark, tables_dir)."""
