"""Incrementally updated tables. Merges are idempotent, so replaying a batch is a no-op."""
