"""Visitor analytics: sessions, journeys, retention and abuse detection."""
