"""Reusable, domain-agnostic ``DataFrame -> DataFrame`` transformations."""
