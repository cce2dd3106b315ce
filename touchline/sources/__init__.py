"""Readers and writers for input tables, lake tables and externally produced directory trees."""
