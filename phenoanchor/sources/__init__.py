"""Readers and writers: raw record tables, SQL views, the feature store and its text form."""
