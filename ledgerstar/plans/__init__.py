"""Whole jobs and reports. Each public function takes a session and the folder that holds the
pipeline's tables (``<root>/<table>.parquet``) and returns a DataFrame."""
