"""Text feature extraction and corpus-level operations."""
