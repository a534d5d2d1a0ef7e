"""Decoding, replay and time travel for raw JSON-RPC call logs."""
