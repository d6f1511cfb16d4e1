"""Slow, row-by-row reference implementation in pure Python that shares no logic with the library."""
