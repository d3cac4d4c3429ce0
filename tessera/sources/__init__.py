"""Readers for the warehouse inputs and writers for its tables."""
