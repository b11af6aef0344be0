"""Readers for the intake tables: delivered lines, deliveries, manifests, contracts."""
