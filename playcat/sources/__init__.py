"""Readers and writers: landed files, the entity topic, staged CSV and the final table."""
