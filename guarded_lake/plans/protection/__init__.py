"""Token and encryption key management."""
