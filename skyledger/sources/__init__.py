"""Readers and writers for the data provider, file storage, catalog tables and databases."""
