"""Readers for the source formats used by the warehouse and back-office jobs.

Most take a *files DataFrame*: one row per file, with the whole file in ``content`` and any other
columns identifying it. :func:`starloom.sources.folders.read_folder` builds one from a directory.
Files are decoded and validated during the scan, without a shuffle.
"""
