"""Readers and writers for backups, dumps, deltas and stored tables."""
