"""Incremental table updates from file streams, tolerant of late and duplicate rows."""
