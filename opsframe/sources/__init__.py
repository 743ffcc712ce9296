"""Declared schemas and batch and streaming readers for the input tables."""
