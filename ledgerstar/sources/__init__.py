"""Readers and writers: CSV extracts, landing JSON Lines, Parquet layers and a JDBC warehouse."""
