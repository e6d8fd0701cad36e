"""Write a stream to a warehouse with exactly-once semantics.

Each query processes the data added since its last run and then stops. Its checkpoint (offsets and state) is stored
inside the warehouse under the name of its first table, so it is backed up and restored along with the data.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from postings_mart.schemas import Table
from postings_mart.sources import files
from postings_mart.sources.scratch import releases_scratch
from postings_mart.sources.warehouse import Commit, Warehouse

type BatchStep = Callable[[Commit, DataFrame], object]


def _get_checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


def _get_batch_identity(warehouse: Warehouse, name: str, batch_id: int) -> dict:
    """Identify a micro-batch by its streaming query id, its batch id and a hash of its offset log entry."""
    folder = _get_checkpoint_folder(warehouse, name)
    query_id = json.loads(files.read_bytes(warehouse.spark, f"{folder}/metadata"))["id"]
    offsets_hash = hashlib.sha256(
        files.read_bytes(warehouse.spark, f"{folder}/offsets/{batch_id}")
    ).hexdigest()
    return {"stream": query_id, "number": batch_id, "plan": offsets_hash}


@releases_scratch
def apply_once(
    warehouse: Warehouse, name: str, step: BatchStep, batch: DataFrame, batch_id: int
) -> None:
    """Commit a micro-batch's writes together with its identity, making retries idempotent.

    A batch that is not a retry must be the next one from the same query. Batch ids alone are not enough: if the
    checkpoint is lost or restored from an older backup, new files arrive under an id that was already committed.
    """
    marker_key = f"published_batch/{name}"
    current = _get_batch_identity(warehouse, name, batch_id)
    last_committed = warehouse.marks.get(marker_key)
    if current == last_committed:
        # Stateful operators rebuild their state only if the batch is fully consumed.
        batch.write.save(format="noop", mode="append")
        return
    last_committed = last_committed or current | {"number": -1}
    if (current["stream"], batch_id) != (
        last_committed["stream"],
        last_committed["number"] + 1,
    ):
        raise RuntimeError(
            f"the saved progress of {name} is lost: batch {batch_id} does not follow the published batch "
            f"{last_committed['number']}. Restore {_get_checkpoint_folder(warehouse, name)} to match the tables."
        )
    with warehouse.commit() as commit:
        step(commit, batch)
        commit.marks[marker_key] = current


def update_tables(
    warehouse: Warehouse,
    tables: Sequence[Table],
    stream: DataFrame,
    step: BatchStep,
    output_mode: str = "append",
) -> None:
    """Create any missing tables, then run `step` on each micro-batch within an atomic commit."""
    with warehouse.commit() as commit:
        for table in tables:
            commit.ensure(table)
    name = tables[0].name
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        partial(apply_once, warehouse, name, step)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=_get_checkpoint_folder(warehouse, name)
    ).awaitTermination()


def deduplicate_arrow_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, ahead of a streaming `dropDuplicates`.

    That operator shuffles every duplicate to the task that holds its state, so a hot key would cause skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
