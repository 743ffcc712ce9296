"""Alarm jobs: series matching, state history, composite alarms, overrides and notifications."""
