"""Structured Streaming jobs that update stored tables as lines and changes arrive.

Each job keeps its checkpoint and tables in one directory. When restarted on that directory, it
resumes without losing or duplicating rows. Late data is always processed, so no job uses a
watermark, and each job keeps its state in its tables rather than in the executors' state store.
"""
