"""Storage-agnostic DataFrame operators. They do not publish tables."""
