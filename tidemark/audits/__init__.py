"""Data quality checks and reports for missing, duplicate, unmapped and silently dropped records."""
