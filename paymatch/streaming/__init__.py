"""Structured Streaming jobs over feed files as they land.

Every stream reads files from a folder with ``maxFilesPerTrigger=1``, so each
landing file is one micro-batch, taken in order of modification time.
Progress lives in a checkpoint folder; a stopped stream resumes from it
without counting a file twice.
"""
