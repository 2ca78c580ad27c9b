"""Spark SQL expression builders for arithmetic, random draws, text formatting and CSV parsing."""
