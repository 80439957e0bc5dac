"""Structured Streaming jobs that incrementally update tables as ratings or points arrive.

Each job stores its tables and checkpoint under a single ``output`` directory. When restarted on
that directory, it resumes from the checkpoint with exactly-once semantics.
"""
