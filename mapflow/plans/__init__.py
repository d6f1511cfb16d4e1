"""Mapping definitions: data model, storage and validation."""
