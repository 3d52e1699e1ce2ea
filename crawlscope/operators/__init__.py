"""Table-level jobs; each takes and returns DataFrames and composes with ``df.transform``."""
