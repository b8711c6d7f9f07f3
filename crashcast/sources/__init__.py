"""Readers and writers: input tables, the feed, uploaded files, stored tables and forecast files."""
