"""Stateful deduplication of a sensor stream, with no limit on how late duplicates can arrive.

``dropDuplicates`` would keep one state key per sample indefinitely. Samples are numbered within their recording, so
one bit each is enough: the state is one bitmap per recording segment, a single key of a few bytes for a typical swing.
The stateful operator has per-column overhead for every key, so a segment's samples are packed into one binary column.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from racketlab.functions.arrow import to_numpy
from racketlab.operators.signals import SEGMENT_SAMPLES, SWING_KEY
from racketlab.runtime import ship_package
from racketlab.schema import AXES

# A packed sample is one 64-bit integer per field, followed by a 64-bit null bitmask.
PACKED_FIELDS = ("recording_id", "segment_start", "place", "player_id", *AXES, "micros")
SEGMENT = PACKED_FIELDS[:2]
PLACE = PACKED_FIELDS.index("place")
# Cap the packed row size, since Spark limits a stateful operator's batches by row count, not by bytes.
MAX_PACKED_SAMPLES = 64


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Return the player, recording, readings and ``sampled_at`` of the first occurrence of each sample.

    Only ``sampled_at`` may be null. Grouping by segment distributes an unbounded recording across all tasks.
    """
    ship_package(samples.sparkSession)
    offset = F.pmod("sample_no", F.lit(SEGMENT_SAMPLES))
    derived = {
        "segment_start": F.col("sample_no") - offset,
        "place": offset,
        "micros": F.unix_micros("sampled_at"),
    }
    bigint_df = samples.withColumns(derived).select(
        *(F.col(name).cast("bigint") for name in PACKED_FIELDS)
    )
    output_columns = (
        F.col(name).cast(samples.schema[name].dataType) for name in (*SWING_KEY, *AXES)
    )
    return (
        bigint_df.mapInArrow(
            _pack_segments, "recording_id bigint, segment_start bigint, samples binary"
        )
        .groupBy(*SEGMENT)
        .applyInPandasWithState(
            _filter_unseen_samples,
            "samples binary",
            "bitmap binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(
            _unpack_segments, ", ".join(f"{name} bigint" for name in PACKED_FIELDS)
        )
        .select(*output_columns, F.timestamp_micros("micros").alias("sampled_at"))
    )


def _pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack samples into rows by segment, deduplicating each batch first so a stuck sender cannot overload one task."""
    for batch in filter(len, batches):
        null_mask = sum(
            to_numpy(column.is_null()).astype(np.int64) << bit
            for bit, column in enumerate(batch.columns)
        )
        values = np.column_stack(
            [*(to_numpy(column.fill_null(0)) for column in batch.columns), null_mask]
        )
        keys = np.column_stack(
            [null_mask % (1 << len(SEGMENT)), values[:, : PLACE + 1]]
        )
        order = np.lexsort(keys.T[::-1])
        key_changed = np.insert(keys[order[1:]] != keys[order[:-1]], 0, True, axis=0)
        is_first = key_changed.any(axis=1)
        unique_indices, chunk_starts = order[is_first], np.flatnonzero(
            key_changed[is_first, :-1].any(axis=1)
        )
        chunk_starts = np.union1d(
            chunk_starts, np.arange(0, len(unique_indices), MAX_PACKED_SAMPLES)
        )
        segments = [
            chunk.tobytes()
            for chunk in np.split(values[unique_indices], chunk_starts[1:])
        ]
        yield batch.select(SEGMENT).take(unique_indices[chunk_starts]).append_column(
            "samples", pa.array(segments)
        )


def _filter_unseen_samples(
    _segment: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = bytes(state.get[0]) if state.exists else b""
    seen = np.unpackbits(
        np.frombuffer(bitmap.ljust(SEGMENT_SAMPLES // 8, b"\0"), np.uint8)
    )
    for pdf in arrivals:
        values = _decode_segments(pdf["samples"].tolist())
        offsets, first_indices = np.unique(values[:, PLACE], return_index=True)
        yield pd.DataFrame(
            np.array([[values[first_indices[seen[offsets] == 0]].tobytes()]], object),
            columns=pdf.columns[-1:],
        )
        seen[offsets] = 1
    state.update((np.packbits(seen).tobytes().rstrip(b"\0"),))


def _unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *columns, null_mask = _decode_segments(batch["samples"].to_pylist()).T.copy()
        arrays = [
            pa.array(column, mask=(null_mask >> bit) % 2 == 1)
            for bit, column in enumerate(columns)
        ]
        yield pa.record_batch(arrays, list(PACKED_FIELDS))


def _decode_segments(segments: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(segments), np.int64).reshape(
        -1, len(PACKED_FIELDS) + 1
    )
