"""Spark jobs that clean, sessionize and analyze the behavior log of an online shop."""

from shoptrail.rules import DEFAULT_RULES, Rules, Stage

__all__ = ["DEFAULT_RULES", "Rules", "Stage"]
