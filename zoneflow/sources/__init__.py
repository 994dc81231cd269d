"""Readers, writers and storage utilities. All locations are caller-supplied paths or URIs."""
