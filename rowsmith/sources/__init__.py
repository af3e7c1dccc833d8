"""Distributed parsers for the raw inputs: line tables and one-file-per-entity folders."""
