"""Spark-native analytics for a fleet of home battery and solar devices.

Raw device messages become validated tables; latest state, energy rollups,
alarm lifecycles, command settlement, firmware resolution, ownership and
retention are all expressed as DataFrame operators that serve batch and
Structured Streaming jobs alike.
"""

from wattline.session import build_session, prepare_session

__all__ = ["build_session", "prepare_session"]
