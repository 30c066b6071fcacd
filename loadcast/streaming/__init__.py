"""Structured Streaming jobs over arriving feed files and scoring requests.

Every job reads a folder as a file stream, keeps its progress in a
checkpoint folder, and either writes through Spark's file sink (which
records committed files in its own log, so a restart neither loses nor
repeats a batch) or merges each micro-batch into a table in a way that
gives the same result when a batch is applied again.
"""
