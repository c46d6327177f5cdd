"""Readers for the delivered feeds."""
