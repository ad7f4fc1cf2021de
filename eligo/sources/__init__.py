"""Readers and writers: landed tables, feed files and the bronze store."""
