"""Batch jobs that process raw input and write tables and models to a caller-specified directory."""
