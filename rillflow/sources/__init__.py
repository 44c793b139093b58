"""Readers that turn delivered raw tables into clean, typed tables."""
