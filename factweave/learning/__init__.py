"""Models trained on a ``Snapshot``: type prediction, link prediction and topic clustering."""
