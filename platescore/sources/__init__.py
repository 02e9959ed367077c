"""Readers and writers for tables, JSON Lines directories, text results and scratch storage."""
