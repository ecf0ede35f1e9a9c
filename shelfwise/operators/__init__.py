"""Reusable table operations of the lending domain."""
