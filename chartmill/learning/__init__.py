"""Suggestions learned from hand-labelled lab lines. They require manual review and never modify rules or facts."""
