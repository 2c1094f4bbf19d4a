"""Monthly demand forecasts per shop and item, from daily sales records, on Apache Spark."""

from panelcast.session import get_session
from panelcast.settings import Settings

__all__ = ["Settings", "get_session"]
