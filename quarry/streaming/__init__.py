"""Restartable incremental jobs and the keyed tables they maintain."""
