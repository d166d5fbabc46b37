"""Structured Streaming jobs that incrementally update tables as files and updates arrive.

Every job checkpoints alongside its tables and resumes after a restart without losing or duplicating
rows. No job uses a watermark: producers resend and correct games weeks later, so late data must
never be dropped.
"""
