"""Batch jobs that write or maintain an output directory."""
