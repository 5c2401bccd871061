"""Models trained on backup history for planning and detecting bad backups."""
