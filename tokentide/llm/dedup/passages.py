"""Passage-level deduplication using the suffix order of a prefix-free parse.

A byte is removed if it lies in a window of ``match_bytes`` bytes that also occurs earlier, either in a
document with a smaller id or in the same document. Identical windows share their phrase's closing trigger,
so no global suffix sort is needed: suffixes are sorted a few triggers at a time across the cluster.

1. Count triggers. Most phrases have a unique trigger and therefore cannot start a repeat.
2. Extract the other phrases as excerpts. An excerpt already seen by the same task is marked as a repeat.
3. Partition the rest by trigger and sort their suffixes using the dictionary and the parse.
4. Split hot triggers, which have too many excerpts for one task, by full excerpt and window content.

Hashes are used only for partitioning and pruning; every repeat is verified against the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.sql import named_columns
from tokentide.llm.arrays.batches import map_batches, with_computed_columns
from tokentide.llm.arrays.hashing import hash_windows
from tokentide.llm.arrays.ragged import Ragged, run_start_mask
from tokentide.llm.dedup.prefix_free import PrefixFreeParser, Phrases
from tokentide.llm.documents import (
    DOC_KEY_COLUMNS,
    TEXT,
    nest_rows_with_keys,
    select_keyed_texts,
)
from tokentide.operators.dedup import first_per_key
from tokentide.runtime import stored

MATCH_BYTES = 100
HOT_TRIGGER_THRESHOLD = 10_000

_EXCERPT_BATCH_SIZE = 1 << 16
_EXCERPT_CACHE_SIZE = 1 << 18
_SPAN_SCHEMA = "doc_no BIGINT, text_key BIGINT, start INT, stop INT"


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    crowded: int = HOT_TRIGGER_THRESHOLD,
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``spans`` (the merged byte ranges removed) and ``kept`` (the remaining bytes).

    Texts are read as UTF-8 bytes, with null treated as empty. Windows never cross document boundaries,
    may overlap their earlier occurrence, and are matched against the original input. Documents with a
    null id sort last. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered arbitrarily but deterministically. Empty input
    produces empty output.

    ``crowded`` is the maximum number of excerpts per trigger sorted in one task; it does not affect the result.
    """

    def remove_spans(documents: pa.StructArray) -> tuple:
        remaining_bytes = [
            b"".join(segments) for segments in _split_around_spans(documents)
        ]
        n_bytes = Ragged.of_bytes(documents.field("text")).lengths
        return (
            n_bytes,
            n_bytes - np.fromiter(map(len, remaining_bytes), np.int64),
            documents.field("spans"),
            remaining_bytes,
        )

    schema = "n_bytes BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: INT, stop: INT>>, kept BINARY"
    docs_with_spans, spans_column = _with_spans(docs, match_bytes, crowded)
    return with_computed_columns(
        docs_with_spans,
        f"struct({TEXT} AS text, {spans_column} AS spans)",
        remove_spans,
        schema,
    ).drop(spans_column)


def drop_repeats(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    crowded: int = HOT_TRIGGER_THRESHOLD,
) -> DataFrame:
    """Remove the passages found by ``remove_repeats`` from ``text``, preserving all input columns.

    Characters split by a span boundary are also removed, and documents consisting entirely of repeats
    are dropped. Texts without repeats, including null and empty ones, are unchanged.
    """

    def remove_spans(documents: pa.StructArray) -> tuple[list[str | None]]:
        texts = (
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _split_around_spans(documents)
        )
        return (
            pa.array(list(texts), pa.string(), mask=documents.field("text").is_null()),
        )

    docs_with_spans, spans_column = _with_spans(docs, match_bytes, crowded)
    retained_docs = docs_with_spans.filter(
        f"NOT exists({spans_column}, span -> span.stop - span.start = octet_length(text))"
    )
    input_expr = f"struct(CAST(text AS STRING) AS text, {spans_column} AS spans)"
    return with_computed_columns(
        retained_docs, input_expr, remove_spans, "text STRING"
    ).drop(spans_column)


def find_repeated_spans(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    crowded: int = HOT_TRIGGER_THRESHOLD,
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``spans`` (sorted, merged byte ranges) for each document with repeats."""
    parser = PrefixFreeParser(match_bytes)
    texts = select_keyed_texts(docs)
    annotated_texts = first_per_key(texts, DOC_KEY_COLUMNS, ["doc_id"]).join(
        _find_unique_trigger_phrases(texts, parser), DOC_KEY_COLUMNS, "left"
    )
    sorted_texts = annotated_texts.select(
        *DOC_KEY_COLUMNS, "text", "lone"
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    schema = f"{_SPAN_SCHEMA}, trigger BIGINT, lead INT, excerpt BINARY"
    excerpts = stored(
        map_batches(sorted_texts, partial(_extract_excerpts, parser), schema)
    )

    spans = excerpts.filter("excerpt IS NULL").select(*DOC_KEY_COLUMNS, "start", "stop")
    candidates = excerpts.filter("excerpt IS NOT NULL")
    hot_triggers = stored(
        candidates.groupBy("trigger")
        .count()
        .filter(f"count > {crowded}")
        .select("trigger")
    )
    if not hot_triggers.isEmpty():
        spans = spans.union(
            _find_repeats_by_content(
                candidates.join(hot_triggers, "trigger", "left_semi"), match_bytes
            )
        )
        candidates = candidates.join(hot_triggers, "trigger", "left_anti")
    corpus_order = [*DOC_KEY_COLUMNS, F.expr("start + lead")]
    by_trigger = (
        candidates.drop("stop")
        .repartition("trigger")
        .sortWithinPartitions("trigger", *corpus_order)
    )
    return stored(
        _merge_spans(
            spans.union(
                map_batches(
                    by_trigger,
                    partial(_find_repeats_by_suffix_order, parser),
                    _SPAN_SCHEMA,
                )
            )
        )
    )


def _find_unique_trigger_phrases(
    texts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Return the indices of phrases with a globally unique trigger as ``lone``, per ``DOC_KEY_COLUMNS``.

    To keep the large trigger aggregation narrow, its rows identify documents by id only. Documents
    that share an id are therefore excluded here, and all of their phrases are compared downstream.
    """

    def extract_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            content = Ragged.of_bytes(batch["text"])
            phrases = parser.parse(content)
            yield _hash_triggers(parser, content, phrases), batch["doc_no"].take(
                phrases.texts
            ), phrases.numbers()

    unique_id_docs = (
        texts.groupBy("doc_no")
        .agg(*named_columns(text_key="min(text_key)", rows="count(*)"))
        .filter("rows = 1")
    )
    unique_triggers = (
        map_batches(
            texts.select("doc_no", "text"),
            extract_triggers,
            "trigger BIGINT, doc_no BIGINT, phrase INT",
        )
        .groupBy("trigger")
        .agg(
            *named_columns(
                doc_no="min(doc_no)", phrase="min(phrase)", occurrences="count(*)"
            )
        )
        .filter("occurrences = 1")
    )
    return stored(
        unique_triggers.join(stored(unique_id_docs), "doc_no")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(*named_columns(lone="collect_list(phrase)"))
    )


def _hash_triggers(
    parser: PrefixFreeParser, content: Ragged, phrases: Phrases
) -> np.ndarray:
    return hash_windows(
        content.values, phrases.closing_triggers, parser.trigger_bytes
    ).view(np.int64)


def _extract_excerpts(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield excerpts from documents sorted in corpus order.

    Each overlapping run of previously seen excerpts is collapsed into one row with a null excerpt.
    """
    seen: set[bytes] = set()

    def deduplicate_excerpt(excerpt: bytes) -> bytes | None:
        if excerpt in seen:
            return None
        seen.add(excerpt)
        return excerpt

    for batch in batches:
        content = Ragged.of_bytes(batch["text"])
        data, all_phrases = content.values.tobytes(), parser.parse(content)
        phrase_offsets = np.searchsorted(all_phrases.texts, np.arange(len(batch)))
        unique_trigger_indices = (
            np.repeat(phrase_offsets, batch["lone"].value_lengths().fill_null(0))
            + batch["lone"].flatten().to_numpy()
        )
        candidate_indices = np.delete(
            np.arange(len(all_phrases.texts)), unique_trigger_indices
        )
        for chunk_start in range(0, len(candidate_indices), _EXCERPT_BATCH_SIZE):
            if len(seen) > _EXCERPT_CACHE_SIZE:
                seen.clear()
            phrases = all_phrases.take(
                candidate_indices[chunk_start : chunk_start + _EXCERPT_BATCH_SIZE]
            )
            stops = phrases.starts + phrases.windows + parser.match_bytes - 1
            byte_slices = map(slice, phrases.starts.tolist(), stops.tolist())
            excerpts = pa.array(
                [deduplicate_excerpt(data[byte_slice]) for byte_slice in byte_slices],
                pa.binary(),
            )

            is_duplicate = excerpts.is_null().to_numpy(zero_copy_only=False)
            extends_run = (
                is_duplicate[1:] & is_duplicate[:-1] & (phrases.starts[1:] < stops[:-1])
            )
            run_starts = np.flatnonzero(np.append(True, ~extends_run))
            is_run_end = np.append(~extends_run, True)
            phrases = phrases.take(run_starts)
            doc_offsets = content.starts[phrases.texts]
            yield (
                *batch.select(DOC_KEY_COLUMNS).take(phrases.texts).columns,
                phrases.starts - doc_offsets,
                stops[is_run_end] - doc_offsets,
                _hash_triggers(parser, content, phrases),
                phrases.closing_triggers - phrases.starts,
                excerpts.take(run_starts),
            )


def _find_repeats_by_suffix_order(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield one span per excerpt that contains repeats.

    An excerpt's windows all overlap, so the span extends from the first repeated window to the last.
    """
    for batch in _rebatch_by_trigger(batches):
        repeats = parser.repeated_windows(
            Ragged.of_bytes(batch["excerpt"]), batch["lead"].to_numpy()
        )
        match_indices = np.flatnonzero(repeats.lengths)
        excerpt_offsets = batch["start"].to_numpy()[match_indices]
        first_repeat = repeats.values[repeats.starts[match_indices]]
        last_repeat = repeats.values[repeats.stops[match_indices] - 1]
        yield *batch.select(DOC_KEY_COLUMNS).take(
            match_indices
        ).columns, excerpt_offsets + first_repeat, excerpt_offsets + last_repeat + parser.match_bytes


def _rebatch_by_trigger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no trigger is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_trigger_start = np.flatnonzero(
            run_start_mask(combined["trigger"].to_numpy())
        )[-1]
        if last_trigger_start:
            yield combined.slice(0, last_trigger_start)
        pending = [combined.slice(last_trigger_start)]
    yield from pending


def _find_repeats_by_content(excerpts: DataFrame, match_bytes: int) -> DataFrame:
    """Return one span per duplicate excerpt and one per duplicate window in the remaining excerpts.

    Every task emits its own copy of boilerplate, so excerpts are deduplicated before being exploded into windows.
    Partial aggregation and splittable joins let this scale to any number of duplicates.
    """

    def find_first_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy("content").agg(
            *named_columns(earliest="min(place)", copies="count(*)")
        )

    def find_duplicate_spans(df: DataFrame, first_occurrences: DataFrame) -> DataFrame:
        repeats = df.join(first_occurrences, "content").filter("place > earliest")
        return repeats.select(
            "place.*", *named_columns(stop="place.start + length(content)")
        )

    full_excerpts = excerpts.select(
        *named_columns(content="excerpt", place="struct(doc_no, text_key, start)")
    )
    distinct_excerpts = stored(find_first_occurrences(full_excerpts))
    windows = distinct_excerpts.select(
        "*", *named_columns(at=f"explode(sequence(0, length(content) - {match_bytes}))")
    ).select(
        *named_columns(
            content=f"substring(content, at + 1, {match_bytes})",
            place="struct(earliest.doc_no, earliest.text_key, earliest.start + at AS start)",
        )
    )
    repeated_windows = stored(find_first_occurrences(windows).filter("copies > 1"))
    return find_duplicate_spans(
        full_excerpts, distinct_excerpts.filter("copies > 1")
    ).union(find_duplicate_spans(windows, repeated_windows))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    With starts and stops sorted independently, a gap exists wherever a stop precedes the next start.
    """
    boundaries = (
        spans.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            *named_columns(
                starts="sort_array(collect_list(start))",
                stops="sort_array(collect_list(stop))",
            )
        )
    )
    merged_columns = named_columns(
        start="filter(starts, (edge, index) -> index = 0 OR edge > stops[index - 1])",
        stop="filter(stops, (edge, index) -> index = size(stops) - 1 OR edge < starts[index + 1])",
    )
    return boundaries.select(*DOC_KEY_COLUMNS, *merged_columns).select(
        *DOC_KEY_COLUMNS, *named_columns(spans="arrays_zip(start, stop)")
    )


def _with_spans(
    docs: DataFrame, match_bytes: int, crowded: int
) -> tuple[DataFrame, str]:
    """Add the repeated spans as a uniquely named column, and return the DataFrame and the column name."""
    spans_column = f"spans_{uuid4().hex}"
    docs_with_spans = nest_rows_with_keys(docs).join(
        find_repeated_spans(docs, match_bytes, crowded), DOC_KEY_COLUMNS, "left"
    )
    return (
        docs_with_spans.select(
            "row.*", *named_columns(**{spans_column: "coalesce(spans, array())"})
        ),
        spans_column,
    )


def _split_around_spans(documents: pa.StructArray) -> Iterator[list[bytes]]:
    for text, spans in zip(
        Ragged.of_bytes(documents.field("text")), documents.field("spans").to_pylist()
    ):
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        yield [
            text[start:stop].tobytes()
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
