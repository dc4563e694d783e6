"""cadenza: a Spark-native catalog and popularity analytics engine for classical-music streaming data.

The library turns landed streaming-service payloads into one normalised catalog of composers, works
(songs), recordings and performers; merges duplicate entities; fills in missing composers from track
searches; appends popularity snapshots in batch or as a stream; and reports rankings, histories and the
largest movers. Every operator is a function from DataFrames to DataFrames, planned by Catalyst.
"""

from cadenza.catalog import Catalog, load_catalog, load_table
from cadenza.session import build_session

__all__ = ["Catalog", "load_catalog", "load_table", "build_session"]
