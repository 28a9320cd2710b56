"""Connectors: reading bar lines, bar files and constituent lists; writing result tables."""
