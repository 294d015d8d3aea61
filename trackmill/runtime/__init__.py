"""Cluster runtime utilities: file system access, shared scratch storage and size estimates."""
