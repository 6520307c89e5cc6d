"""The scoring stream and the live report tables it keeps.

``run_scoring_stream`` feeds every micro-batch to the warehouse loader through
``foreachBatch``. The source's progress lives in the checkpoint; each batch
writes its rows under a key made of a run id (derived from the checkpoint
path, since a new checkpoint restarts batch ids at 0) and the batch id, with
dynamic partition overwrite, so a batch re-run after a crash replaces what the
failed attempt wrote. A malformed or rejected message only changes its own
status; it never fails the batch.

Live tables are renewed after every micro-batch from the partial sums that each
batch leaves in the warehouse. The loader counts a re-delivered position once, and
late messages count in their own minute, so the stream keeps no aggregation state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from streamscore.contract import DEFAULT_CONTRACT, Contract
from streamscore.operators.loading import process_batch
from streamscore.operators.warehouse import Warehouse


def run_id_for(checkpoint: str) -> str:
    """A short stable id for a checkpoint folder."""
    return "r" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def batch_key(run_id: str, batch_id: int) -> str:
    return f"{run_id}-{batch_id:010d}"


def live_table(wh: Warehouse, name: str) -> str:
    return wh.path(f"live/{name}")


def run_scoring_stream(messages: DataFrame, wh: Warehouse, prediction: Column,
                       contract: Contract = DEFAULT_CONTRACT, checkpoint: str | None = None,
                       available_now: bool = True, processing_interval: str | None = None,
                       prepare=None, live: dict[str, Callable[[Warehouse], DataFrame]] | None = None) -> StreamingQuery:
    """Start the land-validate-score-load stream over a message stream.

    ``live`` names report tables to write anew after each micro-batch; ``live_table`` says where they lie.
    """
    checkpoint = checkpoint or wh.checkpoint_path("scoring")
    run_id = run_id_for(checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        process_batch(wh, batch, batch_key(run_id, batch_id), prediction, contract, prepare=prepare)
        for name, report in (live or {}).items():
            report(wh).write.mode("overwrite").parquet(live_table(wh, name))

    writer = messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_interval:
        writer = writer.trigger(processingTime=processing_interval)
    return writer.start()
