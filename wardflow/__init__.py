"""A Spark warehouse for the monthly emergency-care (A&E) returns of care providers."""

from wardflow.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
