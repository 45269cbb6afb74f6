"""Readers and writers for the tables, text files and other formats used by the jobs."""
