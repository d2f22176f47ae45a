"""Data sources: raw tables, landed API responses, the geography seed file and the API itself."""
