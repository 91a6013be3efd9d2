"""Typical weekday traffic counts from five-minute freeway detector readings, on Spark."""

from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile

__all__ = ["DEFAULT_PROFILE", "STATION_KEY", "Profile"]
