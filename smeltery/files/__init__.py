"""Paths on the cluster's file system, and scratch space shared by all executors."""

from smeltery.files.location import Location
from smeltery.files.scratch import materialize, work_folder

__all__ = ["Location", "materialize", "work_folder"]
