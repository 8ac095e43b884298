"""Readers for stored logs, raw messages, topics and schema registries."""
