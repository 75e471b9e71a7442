"""Readers and writers for the input tables and the Bronze, Silver and Gold layers."""
