"""Reusable DataFrame -> DataFrame operators: keys, versions and lookups."""
