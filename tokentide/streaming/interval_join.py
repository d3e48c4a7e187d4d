"""Stateful interval join of rows within one stream, regardless of arrival order."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tokentide.runtime import add_library_to_worker_path

_BUFFER_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "is_lead": pa.bool_(),
        "at": pa.int64(),
        "details": pa.string(),
    }
)
_PAIRS_SCHEMA = "key binary, lead string, follower string, delay_micros bigint"


def join_within_interval(
    df: DataFrame, window_micros: int, num_salts: int, num_buckets: int
) -> DataFrame:
    """Join each lead row to the non-lead rows (followers) with the same key that occur 0 to ``window_micros`` later.

    ``df`` needs a string ``key``, ``is_lead``, a watermarked ``event_timestamp`` and a string ``details``. Each output
    row has the ``key``, the details of its ``lead`` and ``follower``, and ``delay_micros``. Null keys never match.

    Spark's built-in stream-stream join reads and writes the state store several times per row. Here keys are hashed
    into ``num_buckets`` buckets, whose buffered rows are read and written in bulk. A bucket's followers are salted across
    ``num_salts`` groups, with its leads replicated to each. A group's new and buffered rows must fit in task memory.
    """
    add_library_to_worker_path(df.sparkSession)
    salts_expr = f"IF(is_lead, sequence(0, {num_salts} - 1), array(pmod(hash(details, event_timestamp), {num_salts})))"
    salted_df = df.where("key IS NOT NULL").selectExpr(
        f"int(pmod(xxhash64(key), {num_buckets})) AS bucket",
        f"explode({salts_expr}) AS salt",
        "binary(key) AS key",
        "is_lead",
        "unix_micros(event_timestamp) AS at",
        "details",
        "event_timestamp",
    )
    pairs_df = salted_df.groupBy("bucket", "salt").applyInPandasWithState(
        partial(_update_join_state, window_micros),
        _PAIRS_SCHEMA,
        "waiting binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return pairs_df.selectExpr("string(key) AS key", "* EXCEPT (key)")


def _update_join_state(
    window_micros: int,
    _group: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Yield the matches for a group's new rows, and buffer the rows that can still match in state."""
    empty_table = _BUFFER_SCHEMA.empty_table()
    is_lead = pc.field("is_lead")
    buffered_rows = (
        pa.ipc.open_stream(state.get[0]).read_all() if state.exists else empty_table
    )
    chunks = (
        pa.Table.from_pydict(chunk, _BUFFER_SCHEMA) for chunk in arrivals if len(chunk)
    )
    new_rows = pa.concat_tables([empty_table, *chunks])
    all_rows = pa.concat_tables([buffered_rows, new_rows])
    yield from _join_pairs(
        all_rows.filter(is_lead), new_rows.filter(~is_lead), window_micros
    )
    yield from _join_pairs(
        new_rows.filter(is_lead), buffered_rows.filter(~is_lead), window_micros
    )

    watermark_ms = state.getCurrentWatermarkMs()
    expiry_micros = pc.add(
        all_rows["at"], pc.if_else(all_rows["is_lead"], window_micros, 0)
    )
    can_match = pc.greater_equal(expiry_micros, watermark_ms * 1000)
    if pc.any(can_match).as_py():
        state.update((_serialize_rows(all_rows.filter(can_match)),))
        state.setTimeoutTimestamp(
            pc.min(expiry_micros.filter(can_match)).as_py() // 1000 + 1
        )
    else:
        state.remove()


def _join_pairs(
    leads: pa.Table, followers: pa.Table, window_micros: int
) -> Iterator[pd.DataFrame]:
    if leads.num_rows and followers.num_rows:
        joined = leads.join(
            followers,
            "key",
            join_type="inner",
            left_suffix="_of_lead",
            use_threads=False,
        )
        delay = pc.subtract(joined["at"], joined["at_of_lead"])
        pairs = {
            "key": joined["key"],
            "lead": joined["details_of_lead"],
            "follower": joined["details"],
            "delay_micros": delay,
        }
        in_window = pc.and_(
            pc.greater_equal(delay, 0), pc.less_equal(delay, window_micros)
        )
        for batch in pa.table(pairs).filter(in_window).to_batches():
            yield batch.to_pandas(use_threads=False)


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _BUFFER_SCHEMA) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()
