"""Vocabulary utilities: code and name resolution, mapping tables, hierarchies and source code coverage."""
