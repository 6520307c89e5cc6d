"""Compaction: the many small files of a stream become few large ones while the stream goes on.

A first switch sends new batches to a new layer. What the layers before it hold is then merged, sorted by id, and switched
in at once. A batch that was running during the first switch notices it and loads again into the new layer, and a batch that
is retried later replaces its merged rows, so nothing is lost or doubled. No file is deleted: readers that
opened the warehouse earlier keep their tables, and old layers can be removed once they are done.
"""

from __future__ import annotations

import uuid
from copy import copy
from math import ceil

from streamscore.operators.layers import file_system
from streamscore.operators.warehouse import GROWING, SCHEMAS, Warehouse

FILE_BYTES = 256 << 20
# Rows that one task sorts at most. Outcomes take few bytes in a file, but many while they are sorted.
FILE_ROWS = 4_000_000
# Large tables are sorted by these columns, so that scans skip files by their statistics.
_ORDER = {name: ["raw_event_id"] for name in ("raw_landing", "raw_outcomes", "fact_predictions")}


def data_files(wh: Warehouse, name: str) -> int:
    """Files that a reader of the table opens."""
    return len(wh.read(name).inputFiles())


def _bytes(wh: Warehouse, name: str) -> int:
    found = [file_system(wh.spark, wh.path(name, layer)) for layer in wh.layers]
    return sum(fs.getContentSummary(path).getLength() for path, fs in found)


def compact(wh: Warehouse, file_bytes: int = FILE_BYTES, file_rows: int = FILE_ROWS) -> Warehouse:
    """Merge the files of all tables into files of about ``file_bytes`` or ``file_rows``. No row, id, status or time changes.

    Run one compaction at a time. One that dies leaves a whole warehouse behind, and the next one finishes its work.
    """
    past = copy(wh.refresh())
    fresh, merged = (f"layer-{uuid.uuid4().hex[:12]}/" for _ in range(2))
    wh.switch_layers([*past.layers, fresh])

    def merge(name: str) -> list[str]:
        held = past.read(name).inputFiles()
        if held:
            rows, order = past.read(name), _ORDER.get(name)
            files = min(len(held), max(ceil(_bytes(past, name) / file_bytes), ceil(rows.count() / file_rows)))
            rows = (rows.repartitionByRange(files, *order).sortWithinPartitions(*order) if order else rows.coalesce(files))
            rows.write.mode("overwrite").parquet(wh.path(name, merged))
        return sorted(held)

    for name in sorted(SCHEMAS, key=GROWING.__contains__):
        held = merge(name)
        # The batch that ran during the switch may still have added rows on which later batches rely.
        while name in GROWING and sorted(past.read(name).inputFiles()) != held:
            held = merge(name)
    return wh.switch_layers([merged, fresh])
