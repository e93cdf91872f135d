"""Table loading and validation of raw messages."""
