"""Readers for billing extracts and storage for derived tables."""
