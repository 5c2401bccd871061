"""Compute and publish deltas between full database backups with Apache Spark."""
