"""Readers: named tables, uploaded text files and workbooks."""
