"""Models trained on search and document-open events."""
