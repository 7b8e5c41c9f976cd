"""Column expressions, and the small NumPy helpers that run inside tasks."""
