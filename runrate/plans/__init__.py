"""Schedulable jobs that read input, apply operators and publish tables."""
