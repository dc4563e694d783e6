"""Build landed payload rows for golden cases."""

from __future__ import annotations

import datetime as dt
import json

from cadenza.schema import LANDED_PAYLOAD

T0 = dt.datetime(2021, 3, 1, 6, 0, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """rows: (source_id, kind, request_key, minutes after T0, body as dict/list or raw str)."""
    data = [(s, k, key, T0 + dt.timedelta(minutes=m), b if isinstance(b, str) else json.dumps(b))
            for s, k, key, m, b in rows]
    return spark.createDataFrame(data, LANDED_PAYLOAD)
