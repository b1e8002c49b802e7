"""Readers: the folder of tables, saved registry and store files, landing lines, topics."""
