"""Models built on historical weeks: risk scores, forecasts, patterns and rule suggestions."""
