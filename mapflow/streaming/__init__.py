"""Streaming versions of the batch jobs. Results do not depend on arrival order, batch boundaries or restarts."""
