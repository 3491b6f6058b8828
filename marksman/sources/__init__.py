"""Typed reads of delivered records and parsing of uploaded delimited files."""
