"""Readers and writers: tables, landing listings, archives, cache, registry, exports."""
