"""Structured Streaming jobs for the live feed and incoming CSV files.

Each job keeps its checkpoints and output under one directory, and resumes from those checkpoints
when restarted on it. Neither restarts nor micro-batch boundaries affect the output.
"""
