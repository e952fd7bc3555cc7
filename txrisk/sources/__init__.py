"""Readers and writers: tables, message topics, models and run logs."""
