"""Structured Streaming jobs that incrementally update output tables as files of sale lines arrive.

Each job stores its checkpoint and tables under ``output`` and resumes from the checkpoint when
restarted on the same folder. No watermarks are used, because a sale can arrive months late and
must still count toward the week in which it occurred.
"""
