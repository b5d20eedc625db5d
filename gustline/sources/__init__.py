"""Readers for the hub's two endpoints, archives and lake tables. All output conforms to `schemas`."""
