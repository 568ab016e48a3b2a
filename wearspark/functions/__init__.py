"""Payload schemas and column expressions."""

from wearspark.functions import columns, schemas

__all__ = ["columns", "schemas"]
