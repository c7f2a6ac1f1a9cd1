"""Manually maintained rule tables that drive standardisation."""

from chartmill.rules.profiles import SourceProfiles
from chartmill.rules.ruleset import RuleSet

__all__ = ["RuleSet", "SourceProfiles"]
