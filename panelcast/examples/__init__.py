"""Usage examples to copy and adapt."""
