"""Reusable DataFrame operators that Spark does not offer as one call."""

from ribbon.operators.components import connected_components
from ribbon.operators.latest import latest_per_key
from ribbon.operators.sampling import stratified_sample

__all__ = ["connected_components", "latest_per_key", "stratified_sample"]
