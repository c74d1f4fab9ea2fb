"""Gatehold: analyze and predict departure delays from flight and weather records on Spark."""

from gatehold.settings import ModelSettings, Settings

__all__ = ["ModelSettings", "Settings"]
