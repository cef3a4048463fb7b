"""Send NumPy arrays between tasks through a shuffle, compressed and chunked into small rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitemill.plans.tasks import Batches, Columns, as_lists, map_batches, pack, unpack

MESSAGE_SCHEMA = "task int, turn int, kind string, peer int, piece int, data binary"
# Keep chunks small because Spark buffers thousands of rows regardless of their size.
_PIECE_BYTES = 4_096


class TaskMessage(NamedTuple):
    """Arrays addressed to a `task`, delivered in `turn` order. The first four fields form a unique key."""

    task: int
    turn: int
    kind: str
    peer: int
    arrays: tuple[np.ndarray, ...]

    def rows(self) -> Columns:
        """Serialize the message into columns matching `MESSAGE_SCHEMA`."""
        table = pa.table(
            {
                str(i): as_lists(array, [len(array)])
                for i, array in enumerate(self.arrays)
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        data = np.frombuffer(sink.getvalue(), np.uint8)
        chunk_sizes = np.diff(np.arange(0, len(data), _PIECE_BYTES), append=len(data))
        key_values = {
            name: [value] * len(chunk_sizes)
            for name, value in zip(self._fields, self[:-1])
        }
        return {
            **key_values,
            "piece": np.arange(len(chunk_sizes)),
            "data": pack(data, chunk_sizes),
        }


def dispatch_messages(
    messages: DataFrame,
    num_tasks: int,
    handler: Callable[[int, Iterator[TaskMessage]], Iterable[Columns]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Call `handler` with each task ID and an iterator over its messages. IDs must be less than `num_tasks`."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for task_id, task_messages in groupby(
            _reassemble_messages(batches), lambda message: message.task
        ):
            yield from handler(task_id, task_messages)

    partitioned = messages.repartitionById(num_tasks, "task")
    return map_batches(
        partitioned.sortWithinPartitions(*TaskMessage._fields[:-1], "piece"),
        process_partition,
        schema,
    )


def _reassemble_messages(batches: Batches) -> Iterator[TaskMessage]:
    def iter_parts() -> Batches:
        for batch in filter(len, batches):
            starts = np.union1d(0, np.flatnonzero(batch["piece"].to_numpy() == 0))
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    for key, parts in groupby(
        iter_parts(),
        lambda part: [part[name][0].as_py() for name in TaskMessage._fields[:-1]],
    ):
        data = np.concatenate(
            [unpack(part["data"], np.dtype(np.uint8))[0] for part in parts]
        )
        reader = pa.ipc.open_stream(
            pa.py_buffer(data), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        yield TaskMessage(
            *key,
            tuple(
                column.values.to_numpy() for column in reader.read_next_batch().columns
            ),
        )
