"""Readers: layer tables, landed page files and the paged directory API."""
