"""Read, insert, delete, validation and maintenance operators for graphs."""
