"""The jobs: each function maps tables (and parameters) to a result DataFrame."""
