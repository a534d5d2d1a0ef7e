"""Small test datasets and simple, unoptimized Python reference implementations for the library."""
