"""Typed table readers, vendor payload decoding and the bar store."""
