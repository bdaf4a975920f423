"""Shared storage utilities that prevent interrupted runs from corrupting data."""
