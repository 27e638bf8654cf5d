"""Batch jobs. Each reads and writes the paths it is given and is safe to rerun after any failure."""
