"""Readers for the labelled corpora: Parquet tables with declared schemas and CSV exports."""
