"""HTTP request analytics on Spark: from raw requests to metrics, dashboards and traffic reports."""

from hitmill.model import STANDARD_METRICS, MetricSpec
from hitmill.session import build_session

__all__ = ["STANDARD_METRICS", "MetricSpec", "build_session"]
