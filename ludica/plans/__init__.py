"""End-to-end jobs. Each job takes (spark, source_dir) and returns a DataFrame."""
