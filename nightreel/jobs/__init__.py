"""Batch jobs that write tables and reports. Each is safe to rerun or restart if interrupted."""
