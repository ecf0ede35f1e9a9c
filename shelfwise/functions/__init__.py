"""Column-level helpers shared by the lending jobs."""
