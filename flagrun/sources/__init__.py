"""Readers for the decoded match tables and the exported files."""
