"""Readers and writers: log tables, text logs, saved results, rendered lines."""
