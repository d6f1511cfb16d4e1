import pytest

from mapflow.llm import links


@pytest.fixture
def tiny_slices(as_if_huge, monkeypatch):
    """Reduce the slice size so that even small buckets split into several tiles, and disable broadcast joins."""
    monkeypatch.setattr(links, "SLICE_NODES", 8)
