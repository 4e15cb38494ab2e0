"""Readers and writers at the edges of every job: tables, raw lines, files, topics, the store."""
