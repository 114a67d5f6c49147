"""Structured Streaming jobs: continuous load, refresh and rollups.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  ``catch_up=True`` processes what has landed and
stops (``availableNow``); otherwise the job triggers every poll interval.
"""
