"""Readers and writers: landing files, layers, keyed tables, exports and serving tables."""
