"""Readers and writers: tables, landed text files, archives, listings, sinks."""
