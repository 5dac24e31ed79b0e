"""Readers and writers: XML reports, CSV sales files and Parquet tables."""
