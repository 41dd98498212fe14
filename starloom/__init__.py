"""Starloom: PySpark pipelines that load raw business files into a validated star schema."""

__version__ = "0.1.0"
