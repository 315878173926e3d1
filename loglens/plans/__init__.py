"""Whole analyses over a data set folder: per-query plans and batch jobs."""
