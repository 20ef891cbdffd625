"""Readers for raw deliveries and exported tables, and writers for stored tables."""
