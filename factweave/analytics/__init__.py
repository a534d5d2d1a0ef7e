"""Statistics and graph algorithms over a ``Snapshot``."""
