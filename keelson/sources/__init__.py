"""Sources: table readers, the log stream source and the warehouse slice scan."""

from keelson.sources.tables import read_table, join_small, fits_broadcast

__all__ = ["read_table", "join_small", "fits_broadcast"]
