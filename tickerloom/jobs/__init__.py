"""Batch jobs that write to the given output paths. Each is safe to rerun after an interruption."""
