"""Readers for the archive tables and the live JSON feed."""
