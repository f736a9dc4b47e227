"""Reusable DataFrame transformations for building feeds and reports."""
