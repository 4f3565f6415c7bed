"""Smeltery: a bronze, silver and gold warehouse for CRM and ERP exports, on plain PySpark."""

from smeltery.plans.feeds import FEEDS, Feed
from smeltery.plans.layers import Layers
from smeltery.session import build_session
from smeltery.warehouse import Warehouse, open_layers

__all__ = ["FEEDS", "Feed", "Layers", "Warehouse", "build_session", "open_layers"]
