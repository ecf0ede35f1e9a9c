"""Named reports and jobs of the lending domain."""
