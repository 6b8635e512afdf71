"""Parsers of landed service replies, one module per feed, and the reject counter."""
