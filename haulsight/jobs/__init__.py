"""Batch jobs from files to files.

A job takes the session and its locations, writes named subfolders of its ``output`` and returns
a few counts. Any job can be run again, also after a stop, without doubling a row.

A job that reads CSV or JSON lines keeps each record that is no row whole in ``unreadable``, and
counts them. ``splittable`` promises that no CSV cell holds a line break, so that large files are
read in parallel.
"""
