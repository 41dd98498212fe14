"""Parquet tables with atomic commits, and scratch space on shared storage."""

from starloom.storage.folder import Folder
from starloom.storage.journal import Journal
from starloom.storage.scratch import job_root, stage, staging_scope
from starloom.storage.table import Draft, Table

__all__ = ["Draft", "Folder", "Journal", "Table", "job_root", "stage", "staging_scope"]
