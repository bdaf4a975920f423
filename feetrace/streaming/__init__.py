"""Streaming jobs that monitor billing messages to detect faults before the week ends.

Messages can arrive weeks late and must still be counted, so no job sets a watermark.
"""
