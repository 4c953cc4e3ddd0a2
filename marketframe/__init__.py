"""Market-data features, research reports and tick streams on PySpark."""

from marketframe.config import FeatureConfig, Settings
from marketframe.session import build_session

__all__ = ["FeatureConfig", "Settings", "build_session"]
