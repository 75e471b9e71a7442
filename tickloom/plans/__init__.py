"""Batch jobs that apply operators to data at the given locations. Each is safe to rerun."""
