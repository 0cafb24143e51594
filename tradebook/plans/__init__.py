"""Compositions of operators into runs: one batch, its stages, operations cycles and reprocessing."""
