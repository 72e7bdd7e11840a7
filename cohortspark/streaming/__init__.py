"""Streaming jobs that incrementally update stored results, handling late and duplicate rows.

Each job has a directory for its checkpoint and tables. When restarted with the same directory, it
resumes where it stopped without losing or double-counting rows.
"""
