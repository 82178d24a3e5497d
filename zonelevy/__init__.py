"""Spark jobs that assign local levies to property accounts and audit the results."""

from zonelevy.config import Layer, Season
from zonelevy.plans.assessment import Assessment
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.store import Store

__all__ = ["Assessment", "Inputs", "Layer", "Season", "Store"]
