"""Readers of the raw tables and text files, line parsers, and file sinks."""
