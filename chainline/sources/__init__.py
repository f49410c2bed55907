"""Landed inputs (chain payloads, session feed) and the stored tables."""
