"""Bus telemetry and timetable analytics on Apache Spark."""

from kerbline.session import build_session
from kerbline.sources.lake import Lake

__all__ = ["Lake", "build_session"]
