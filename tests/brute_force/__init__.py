"""Slow, pure-Python reference implementations of the jobs. They share no code with the library.

Each takes the input tables as ``{name: [row as dict]}`` and returns the expected rows as dicts.
"""
