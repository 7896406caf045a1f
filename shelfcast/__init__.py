"""Weekly retail demand analytics and forecasting on Apache Spark."""

from shelfcast.config import ADVANCED, QUICK, SIMPLE, ForestSettings, Preset, Season

__version__ = "0.1.0"
__all__ = ["ADVANCED", "QUICK", "SIMPLE", "ForestSettings", "Preset", "Season"]
