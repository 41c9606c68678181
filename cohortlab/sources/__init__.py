"""Readers that turn course exports into typed tables, and writers for exports."""
