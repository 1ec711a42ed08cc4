"""Batch jobs that read from and write to storage. Callers supply the paths and configuration."""
