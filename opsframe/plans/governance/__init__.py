"""Governance: drift detection, access decisions, and secret versioning, rotation, purging and leak detection."""
