"""Batch jobs for the movie catalogue, composed from sources and operators."""
