"""Exact substring deduplication: remove every long repeated passage using a distributed sparse suffix sort.

Each window of `min_bytes` bytes has a *core* (its minimizer): the fixed-length substring with the smallest hash.
The core depends only on the window's content, so equal windows have equal cores. Adjacent windows usually share a
core and together form a *fragment*. Fragments whose core occurs more than once are shuffled by core, and each task
suffix-sorts its buckets.

A skewed bucket is salted into sub-buckets that are sorted separately. Its fragments are then deduplicated and split
into narrower fragments with longer cores for the next round. Eventually a core spans a whole window, so the process
terminates without any task having to hold a large group.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    octet_length,
)
from xxhash import xxh3_64_intdigest

from tillmark.llm import ragged
from tillmark.llm.batches import (
    map_groups,
    map_slices,
    find_run_offsets,
    with_computed_columns,
)
from tillmark.llm.hashing import GOLDEN_GAMMA, PrefixHashes
from tillmark.llm.suffix_sort import find_repeats_around_anchors
from tillmark.llm.texts import text_hash_key, text_of, unique_column_name
from tillmark.operators.joins import LookupTable, lookup
from tillmark.operators.lineage import spill

MIN_BYTES = 400
BUCKET_ROWS = 1024

_NARROWING_FACTOR = 4
_POSITION_BITS = 20
_WINDOWS_PER_BATCH = 1 << 16
_FRAGMENT_SCHEMA = "key binary, start long, end long, core long, lead long, data binary"


class _FragmentRow(NamedTuple):
    """Byte range `start` to `end` of a text: a fragment awaiting sorting or, if `data` is None, a confirmed repeat."""

    key: bytes
    start: int
    end: int
    core: int | None = None
    lead: int | None = None
    data: bytes | None = None


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    text_column: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also occurs at another position.

    All occurrences are removed, whether they are in other rows or overlap within one text; matches never cross text
    boundaries. Adds `removed_spans` (maximal byte ranges, end exclusive) and `kept_bytes`, which is binary because a
    span may split a multi-byte character. Existing columns with those names are replaced and others pass through.

    A null text is treated as empty, and a text shorter than `min_bytes` is always kept. Duplicate rows count as
    repeats, so each loses its entire text. No id column is required, and texts of any length are searched in full.
    """
    if not 1 <= min_bytes <= 1 << (_POSITION_BITS - 1) or bucket_rows < 2:
        raise ValueError(
            "min_bytes must be from 1 to 524,288, and bucket_rows at least 2"
        )
    texts = docs.select(
        text_hash_key(text_column).alias("key"), text_of(text_column).alias("text")
    )
    sizes = spill(texts.select("key", octet_length("text").cast("long").alias("end")))
    duplicates = (
        sizes.groupBy("key", "end").count().filter(f"count > 1 AND end >= {min_bytes}")
    )
    span_dfs = [
        duplicates.selectExpr("key", "0L AS start", "end"),
        *_find_repeated_spans(texts, min_bytes, bucket_rows),
    ]

    key_column = unique_column_name(docs, "_key")
    spans_column = unique_column_name(docs, "_spans")
    spans_by_text = (
        reduce(DataFrame.union, span_dfs)
        .groupBy("key")
        .agg(flatten(collect_list(array("start", "end"))))
    )
    keyed_docs = docs.withColumn(key_column, text_hash_key(text_column))
    docs_with_spans = lookup(
        keyed_docs,
        LookupTable(spill(spans_by_text.toDF(key_column, spans_column)), [key_column]),
        keys_like=sizes.toDF(key_column, "end"),
    )
    schema = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    return with_computed_columns(
        docs_with_spans,
        _remove_spans,
        schema,
        text_of(text_column).cast("binary"),
        col(spans_column),
    ).drop(key_column, spans_column)


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield each round's repeated spans in the distinct texts. `width` is the number of core positions per window."""
    width = 1 << (max(1, 2 * min_bytes // 3).bit_length() - 1)
    candidates = texts.dropDuplicates(["key"]).join(
        _find_shared_cores(texts, min_bytes, width), "key"
    )
    round_df = spill(
        map_slices(
            candidates,
            partial(_build_initial_fragments, min_bytes, width),
            _FRAGMENT_SCHEMA,
        )
    )
    while True:
        yield round_df.filter("core IS NULL").select("key", "start", "end")
        fragments = round_df.filter("core IS NOT NULL")
        if fragments.count() == 0:
            return
        skewed_cores = (
            fragments.groupBy("core")
            .agg(ceil(count("*") / bucket_rows).alias("salts"))
            .filter("salts > 1")
        )
        salted = lookup(fragments, LookupTable(spill(skewed_cores), ["core"]))
        bucket = expr("xxhash64(core, pmod(xxhash64(key, start), coalesce(salts, 1)))")
        width = max(1, width // _NARROWING_FACTOR)
        round_df = spill(
            map_groups(
                salted,
                bucket,
                partial(_sort_buckets, min_bytes, width),
                _FRAGMENT_SCHEMA,
            )
        )


def _find_shared_cores(texts: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Return the hashes of each text's cores that also occur elsewhere, without shuffling the texts themselves."""
    cores = spill(
        map_slices(
            texts,
            partial(_extract_distinct_cores, min_bytes, width),
            "key binary, core long, twice boolean",
        )
    )
    is_shared = expr("any(twice) OR min(xxhash64(key)) != max(xxhash64(key)) AS shared")
    shared_cores = spill(cores.groupBy("core").agg(is_shared).filter("shared"))
    return spill(
        cores.join(shared_cores, "core", "left_semi")
        .groupBy("key")
        .agg(collect_set("core").alias("cores"))
    )


def _compute_fragments(texts: pa.Array, min_bytes: int, width: int) -> np.ndarray:
    """Return a 5 x N array with one column per fragment: text index, start, end, core hash and core offset."""
    data, offsets = ragged.from_binary(texts)
    core_bytes = min_bytes - width + 1
    batches = [np.zeros((5, 0), np.int64)]
    for batch_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = PrefixHashes(chunk).of(
            slice(None, -core_bytes), slice(core_bytes, None)
        )
        minimizers = (
            hashes * GOLDEN_GAMMA >> _POSITION_BITS << _POSITION_BITS
        ) | np.arange(len(hashes), dtype=np.uint64)
        for level in range(width.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        text_starts = offsets[
            (offsets > batch_start) & (offsets < batch_start + len(minimizers))
        ]
        bounds = np.union1d(find_run_offsets(minimizers), text_starts - batch_start)
        anchors = (minimizers[bounds[:-1]] % (1 << _POSITION_BITS)).astype(np.int64)
        text_indices = np.searchsorted(offsets, batch_start + bounds[:-1], "right") - 1
        starts = batch_start + bounds[:-1] - offsets[text_indices]
        ends = (
            np.minimum(
                batch_start + bounds[1:] - 1 + min_bytes, offsets[text_indices + 1]
            )
            - offsets[text_indices]
        )
        fragments = np.stack(
            [
                text_indices,
                starts,
                ends,
                hashes[anchors].view(np.int64),
                anchors - bounds[:-1],
            ]
        )
        batches.append(fragments[:, ends - starts >= min_bytes])
    return np.concatenate(batches, axis=1)


def _extract_distinct_cores(
    min_bytes: int, width: int, keys: pa.Array, texts: pa.Array
):
    text_indices, _, _, cores, _ = _compute_fragments(texts, min_bytes, width)
    grouped = pa.table({"text": text_indices, "core": cores}).group_by(
        ["text", "core"], use_threads=False
    )
    text_indices, cores, occurrences = (
        column.to_numpy() for column in grouped.aggregate([([], "count_all")]).columns
    )
    return keys.take(text_indices), cores, occurrences > 1


def _build_initial_fragments(
    min_bytes: int, width: int, keys: pa.Array, texts: pa.Array, shared_cores: pa.Array
):
    fragments = _compute_fragments(texts, min_bytes, width)
    candidates = fragments[:, np.isin(fragments[3], shared_cores.flatten().to_numpy())]
    keys, texts = keys.to_pylist(), texts.cast(pa.large_binary()).to_pylist()
    distinct, repeats = _deduplicate_fragments(
        _FragmentRow(
            keys[text_index], start, end, core, lead, texts[text_index][start:end]
        )
        for text_index, start, end, core, lead in map(np.ndarray.tolist, candidates.T)
    )
    return _rows_to_columns([*distinct, *_merge_repeat_rows(repeats)])


def _deduplicate_fragments(
    fragments: Iterable[_FragmentRow],
) -> tuple[list[_FragmentRow], list[_FragmentRow]]:
    """Return the distinct fragments, and the spans of all fragments that have a duplicate and so repeat in full."""
    distinct, duplicated, repeats = {}, set(), []
    for fragment in fragments:
        first = distinct.setdefault(fragment.data, fragment)
        if first is not fragment:
            duplicated.add(first)
            last = repeats[-1] if repeats else None
            if (
                last
                and last.key == fragment.key
                and last.start <= fragment.start <= last.end
            ):
                repeats[-1] = _FragmentRow(
                    last.key, last.start, max(last.end, fragment.end)
                )
            else:
                repeats.append(fragment)
    return list(distinct.values()), [*repeats, *duplicated]


def _sort_buckets(
    min_bytes: int, next_width: int, _offsets: np.ndarray, *columns: pa.Array
):
    """Return the repeats in a batch of buckets, plus narrower fragments of the skewed buckets for the next round."""
    *fields, salts = (column.to_pylist() for column in columns)
    rows = list(map(_FragmentRow, *fields))
    skewed_cores = {row.core for row, num_salts in zip(rows, salts) if num_salts}
    fragments, repeats = _deduplicate_fragments(rows)
    *_, cores, leads, contents = _rows_to_columns(fragments)
    data, bounds = ragged.from_binary(pa.array(contents, pa.large_binary()))
    before, after = find_repeats_around_anchors(
        data, bounds, np.array(leads), find_run_offsets(np.array(cores)), min_bytes
    )
    for row, bytes_before, bytes_after in zip(
        fragments, before.tolist(), after.tolist()
    ):
        if bytes_before + bytes_after:
            repeats.append(
                _FragmentRow(
                    row.key,
                    row.start + row.lead - bytes_before,
                    row.start + row.lead + bytes_after,
                )
            )
    next_fragments = [
        part
        for row in fragments
        if row.core in skewed_cores
        for part in _narrow_fragment(row, min_bytes, next_width)
    ]
    return _rows_to_columns([*_merge_repeat_rows(repeats), *next_fragments])


def _narrow_fragment(
    fragment: _FragmentRow, min_bytes: int, width: int
) -> Iterator[_FragmentRow]:
    """Split a fragment by grouping its windows by core offset. The bytes common to a group become its new core."""
    last_window = len(fragment.data) - min_bytes
    for anchor in range(fragment.lead, -1, -width):
        first = max(0, anchor - width + 1)
        last = min(anchor, last_window)
        if first <= last:
            core = (
                xxh3_64_intdigest(
                    fragment.data[anchor : anchor + min_bytes - width + 1]
                )
                >> 1
            )
            start = fragment.start + first
            data = fragment.data[first : last + min_bytes]
            yield _FragmentRow(
                fragment.key, start, start + len(data), core, anchor - first, data
            )


def _rows_to_columns(rows: list[_FragmentRow]) -> list[list]:
    return [[row[index] for row in rows] for index in range(len(_FragmentRow._fields))]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _merge_repeat_rows(repeats: Iterable[_FragmentRow]) -> list[_FragmentRow]:
    spans_by_text = defaultdict(list)
    for row in repeats:
        spans_by_text[row.key].append((row.start, row.end))
    return [
        _FragmentRow(key, *span)
        for key, spans in spans_by_text.items()
        for span in _merge_spans(spans)
    ]


def _remove_spans(texts: pa.Array, edges: pa.Array) -> tuple[list, list]:
    removed_spans = [
        _merge_spans(zip(row_edges[::2], row_edges[1::2])) if row_edges else []
        for row_edges in edges.to_pylist()
    ]
    kept_bytes = []
    for text, spans in zip(texts.to_pylist(), removed_spans):
        bounds = [0, *(edge for span in spans for edge in span), len(text)]
        kept_bytes.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return removed_spans, kept_bytes
