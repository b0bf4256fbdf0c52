"""Shared storage utilities: scratch space, marker files and incrementally loaded tables."""
