"""Dashboard specifications and their evaluation plans."""
