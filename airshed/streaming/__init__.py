"""Structured Streaming jobs over the message topic. All resume from checkpoints on restart."""
