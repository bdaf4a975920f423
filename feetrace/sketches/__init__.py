"""Sketch-based queries for analyses that do not justify a full shuffle by phone number."""
