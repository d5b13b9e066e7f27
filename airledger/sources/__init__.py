"""Readers and writers: catalogue, station lists, cursors, pages, keyed tables."""
