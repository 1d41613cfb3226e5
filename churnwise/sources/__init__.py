"""Readers and writers: declared-schema table scans, stored tables and reports."""
