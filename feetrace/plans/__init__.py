"""The weekly audit pipeline: its stages and the jobs that save and publish their results."""
