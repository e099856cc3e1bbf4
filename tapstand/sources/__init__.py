"""Read tables and CSV text, publish job outputs, and persist intermediate results."""
