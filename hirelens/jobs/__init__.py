"""Batch jobs that read input paths, write outputs and report their results."""
