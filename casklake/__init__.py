"""Casklake builds a star schema from a drinks wholesaler's sales files and runs analytics on it with Spark."""

from casklake.plans.build import build_lake
from casklake.plans.lake import Lake
from casklake.plans.staging import Staging

__all__ = ["Lake", "Staging", "build_lake"]
