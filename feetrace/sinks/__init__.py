"""Output sinks for the weekly report."""
