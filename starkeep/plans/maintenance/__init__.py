"""Warehouse maintenance: history repair, key remapping and constraint enforcement."""
