"""Sources: the landed catalog tables, the landing listing and API pages."""

from ludex.sources.catalog import Catalog, Load, load_number

__all__ = ["Catalog", "Load", "load_number"]
