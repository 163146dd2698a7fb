"""Cabin crew jobs: user table maintenance and day-off booking."""
