"""Fraud-network analytics for insurance claims, as Spark jobs."""

from claimweave.session import build_session
from claimweave.sources.dataset import Dataset
from claimweave.sources.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session"]
