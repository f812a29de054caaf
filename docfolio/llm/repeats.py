"""Corpus-wide exact substring deduplication using suffix arrays over a prefix-free parse.

Identical substrings contain the same closing trigger, so suffix sorting can be sharded by trigger. There are three
stages. Only the second shuffles phrases, and only those from the repetitive part of the corpus:

1. Count triggers by hash. A phrase whose trigger occurs only once cannot start a duplicate substring.
2. Shuffle the remaining phrases to their shards, then sort the suffixes and compare adjacent ones byte by byte.
3. Collect each document's duplicate spans and remove them.

Hashes only select candidates for comparison, so the result is exact. Phrases are deduplicated map-side, before the
shuffle. To avoid skew, the substrings of a hot trigger are distributed over all shards by a hash of their full content.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, flatten, when

from docfolio.llm.frames import byte_count
from docfolio.llm.parcels import apply_per_shard
from docfolio.llm.prefix_free import PrefixFreeParser, hash_windows, factorize_rows
from docfolio.llm.texts import Texts, group_starts, concat_ranges
from docfolio.session import checkpoint

MIN_BYTES = 100

# Approximate bytes of input text per shard.
SHARD_BYTES = 2**20

# A trigger is a hot key ("crowded") if its count exceeds both this threshold and the number of shards. The second
# bound keeps the list of hot triggers below ``SHARD_BYTES`` entries.
CROWDED_PHRASES = 20_000

# Approximate bytes of phrase contexts that a task materializes at a time.
CONTEXT_BYTES = 8 * 2**20

# One trigger occurrence. Within a block, a trigger's first occurrence holds the total ``count`` and the rest hold 0.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("digest", "<u4"),
        ("place", "<i4"),
        ("count", "<i4"),
        ("doc_id", "<i8"),
        ("shard", "<i4"),
    ]
)

MARKS_SCHEMA = "doc_id long, marks array<long>"
CUTS_SCHEMA = "doc_id long, cuts array<struct<variant int, start int, end int>>"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Corpus order is by ``doc_id``, then by offset. Substrings never cross documents, may overlap, and are matched
    against the original input. Returns one row per input row with ``doc_id``, ``n_bytes``, the merged ``removed``
    spans (end-exclusive), and the ``kept`` bytes. ``kept`` is binary because a span may split a multi-byte character.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are excluded from matching
    and kept intact. Duplicate rows count as one document and get the same result. Different texts with the same id
    are ordered by hash. Empty input gives empty output, and other columns are ignored.
    """
    parser = PrefixFreeParser(min_bytes)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    shards = (texts.agg(F.sum(byte_count())).first()[0] or 0) // SHARD_BYTES + 1

    emit_triggers = partial(_emit_trigger_occurrences, parser, shards)
    mark_triggers = partial(_mark_recurring_triggers, shards)
    marks = apply_per_shard(
        texts.filter("doc_id IS NOT NULL"),
        emit_triggers,
        OCCURRENCE_DTYPE,
        mark_triggers,
        MARKS_SCHEMA,
    )
    marks = checkpoint(_collect_per_document(marks, "marks"))
    hot_triggers = (
        marks.filter("doc_id IS NULL").select(explode("marks")).toArrow()[0].to_numpy()
    )

    # Both joins reuse the same shuffle of the texts.
    variant = F.hash("text").alias("variant")
    candidates_df = texts.join(marks, "doc_id", "left").select(
        "doc_id",
        variant,
        "marks",
        when(col("marks").isNotNull(), col("text")).alias("text"),
    )
    emit_phrases = partial(_emit_phrases, parser, shards, np.sort(hot_triggers))
    cuts = apply_per_shard(
        candidates_df,
        emit_phrases,
        _phrase_dtype(parser),
        partial(_find_cuts, parser),
        CUTS_SCHEMA,
    )
    return (
        texts.join(_collect_per_document(cuts, "cuts"), "doc_id", "left")
        .select("*", variant)
        .mapInArrow(_apply_cuts, RESULT_SCHEMA)
    )


def _collect_per_document(rows: DataFrame, name: str) -> DataFrame:
    """Concatenate the arrays in column ``name`` per document. The result's size is bounded by the document's length."""
    return (
        rows.repartition("doc_id")
        .groupBy("doc_id")
        .agg(flatten(collect_list(name)).alias(name))
    )


def _phrase_dtype(parser: PrefixFreeParser) -> np.dtype:
    """Build the dtype for a phrase's context and start location. A ``lead`` of 0 flags known duplicate substrings."""
    location_fields = [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4")]
    return np.dtype([("shard", "<i4"), *location_fields, ("context", parser.context)])


def _shard_addresses(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to an address with the shard id in the high 32 bits and the within-shard digest in the low 32."""
    return ((hashes >> 32) % shards << 32 | hashes & 0xFFFFFFFF).astype(np.int64)


def _group_by_document(doc_ids: np.ndarray, values: pa.Array, name: str) -> pa.Table:
    order = np.argsort(doc_ids, kind="stable")
    group_offsets = np.flatnonzero(group_starts(doc_ids[order]))
    grouped_values = pa.ListArray.from_arrays(
        np.append(group_offsets, len(order)), values.take(order)
    )
    return pa.table(
        {"doc_id": doc_ids[order][group_offsets].astype(np.int64), name: grouped_values}
    )


def _emit_trigger_occurrences(
    parser: PrefixFreeParser, shards: int, rows: pa.RecordBatch
) -> Iterator[np.ndarray]:
    texts = Texts.of(rows["text"])
    _, _, triggers = parser.parse(texts)
    doc_indices = texts.owners(triggers)
    addresses = _shard_addresses(
        hash_windows(texts.data, triggers, parser.window), shards
    )
    _, first_indices, counts = np.unique(
        addresses, return_index=True, return_counts=True
    )
    records = np.zeros(len(triggers), OCCURRENCE_DTYPE)
    records["digest"], records["count"][first_indices] = addresses, counts
    records["doc_id"], records["place"] = (
        rows["doc_id"].to_numpy()[doc_indices],
        triggers - texts.bounds[doc_indices],
    )
    records["shard"] = np.where(
        records["count"] > 0,
        addresses >> 32,
        _shard_by_doc_id(records["doc_id"], shards),
    )
    yield records


def _shard_by_doc_id(doc_ids: np.ndarray, shards: int) -> np.ndarray:
    """Hash-partition by document id to distribute records that do not need to be co-located."""
    return (doc_ids * 0x9E3779B1 >> 8) % shards


def _mark_recurring_triggers(shards: int, seen: np.ndarray) -> pa.Table:
    """Return the offsets of recurring triggers per document, plus any hot trigger addresses under a null id."""
    unique_digests, digest_ids = np.unique(seen["digest"], return_inverse=True)
    totals = np.bincount(digest_ids, seen["count"])
    recurring = seen[(totals[digest_ids] > 1) | (seen["count"] == 0)]
    marks = _group_by_document(
        recurring["doc_id"], pa.array(recurring["place"].astype(np.int64)), "marks"
    )
    hot_triggers = int(seen["shard"][0]) << 32 | unique_digests[
        totals > max(CROWDED_PHRASES, shards)
    ].astype(np.int64)
    return (
        pa.concat_tables([marks, pa.table([[None], [hot_triggers]], marks.schema)])
        if len(hot_triggers)
        else marks
    )


def _emit_phrases(
    parser: PrefixFreeParser, shards: int, crowded: np.ndarray, rows: pa.RecordBatch
) -> Iterator[np.ndarray]:
    texts = Texts.of(rows["text"])
    phrase_dtype = _phrase_dtype(parser)
    marked_phrases = np.stack(
        _parse_marked_phrases(parser, texts, rows["marks"], crowded, shards)
    )
    num_chunks = marked_phrases.shape[1] * phrase_dtype.itemsize // CONTEXT_BYTES + 1
    for starts, counts, triggers, shard_ids in np.array_split(
        marked_phrases, num_chunks, axis=1
    ):
        phrases = np.zeros(len(starts), phrase_dtype)
        doc_indices = texts.owners(starts)
        phrases["doc_id"], phrases["variant"] = rows["doc_id"].take(doc_indices), rows[
            "variant"
        ].take(doc_indices)
        phrases["start"], phrases["shard"] = (
            starts - texts.bounds[doc_indices],
            shard_ids,
        )
        phrases["context"] = parser.contexts(texts.data, starts, counts, triggers)
        unique_indices, duplicate_runs = _deduplicate_phrases(phrases)
        duplicate_runs["shard"] = _shard_by_doc_id(duplicate_runs["doc_id"], shards)
        yield phrases[unique_indices]
        yield duplicate_runs


def _parse_marked_phrases(
    parser: PrefixFreeParser,
    texts: Texts,
    marks: pa.ListArray,
    crowded: np.ndarray,
    shards: int,
) -> tuple[np.ndarray, ...]:
    """Return the start offsets, substring counts, triggers and shard ids of the phrases at marked triggers.

    Phrases with a hot trigger (listed in ``crowded``) are exploded into one entry per substring.
    """
    starts, counts, triggers = parser.parse(texts)
    doc_indices = texts.owners(triggers)
    marked_keys = (
        marks.value_parent_indices().to_numpy() << 32 | marks.flatten().to_numpy()
    )
    selected = np.flatnonzero(
        _isin_sorted(
            doc_indices << 32 | triggers - texts.bounds[doc_indices],
            np.sort(marked_keys),
        )
    )
    addresses = _shard_addresses(
        hash_windows(texts.data, triggers[selected], parser.window), shards
    )

    is_hot = _isin_sorted(addresses, crowded)
    fanout = np.where(is_hot, counts[selected], 1)
    starts = concat_ranges(starts[selected], fanout)
    selected, addresses, is_hot = (
        np.repeat(values, fanout) for values in (selected, addresses, is_hot)
    )
    addresses[is_hot] = _shard_addresses(
        hash_windows(texts.data, starts[is_hot], parser.length), shards
    )
    return (
        starts,
        np.where(is_hot, 1, counts[selected]),
        triggers[selected],
        addresses >> 32,
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values, side="right") > np.searchsorted(
        sorted_keys, values
    )


def _deduplicate_phrases(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each context's first phrase in corpus order, and the substring runs of the duplicates."""
    sort_keys = [phrases["start"], phrases["variant"], phrases["doc_id"]]
    order = np.lexsort(sort_keys)
    order = order[np.any([group_starts(key[order]) for key in sort_keys], axis=0)]
    first_indices, _ = factorize_rows(phrases["context"][order])
    dup_indices = np.delete(order, first_indices)
    return order[first_indices], _merge_repeat_ranges(
        phrases,
        dup_indices,
        phrases["start"][dup_indices],
        phrases["context"]["count"][dup_indices],
    )


def _merge_repeat_ranges(
    phrases: np.ndarray, owners: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Merge adjacent duplicate ranges, given in corpus order, into phrase records that need no further comparison."""
    is_run_start = group_starts(phrases["doc_id"][owners]) | group_starts(
        phrases["variant"][owners]
    )
    is_run_start[1:] |= starts[1:] != (starts + counts)[:-1]
    runs = np.zeros(is_run_start.sum(), phrases.dtype)
    runs["doc_id"], runs["variant"] = (
        phrases["doc_id"][owners[is_run_start]],
        phrases["variant"][owners[is_run_start]],
    )
    runs["start"], runs["context"]["count"] = starts[is_run_start], np.add.reduceat(
        counts, np.flatnonzero(is_run_start)
    )
    return runs


def _find_cuts(parser: PrefixFreeParser, received: np.ndarray) -> pa.Table:
    is_known_duplicate = received["context"]["lead"] == 0
    phrases = received[~is_known_duplicate]
    unique_indices, duplicate_runs = _deduplicate_phrases(phrases)
    context_indices, offsets = parser.repeats(phrases["context"][unique_indices])
    matched_runs = _merge_repeat_ranges(
        phrases,
        unique_indices[context_indices],
        phrases["start"][unique_indices[context_indices]] + offsets,
        np.ones_like(offsets),
    )

    runs = np.concatenate([received[is_known_duplicate], duplicate_runs, matched_runs])
    ends = runs["start"] + runs["context"]["count"] + (parser.length - 1)
    cuts = pa.record_batch(
        {"variant": runs["variant"].copy(), "start": runs["start"].copy(), "end": ends}
    )
    return _group_by_document(runs["doc_id"], cuts.to_struct_array(), "cuts")


def _apply_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        removed_spans = list(
            map(_merge_spans, batch["cuts"].to_pylist(), batch["variant"].to_pylist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, span_list_type),
                "kept": pa.array(map(_remove_spans, texts, removed_spans), pa.binary()),
            }
        )


def _merge_spans(cuts: list[dict] | None, variant: int) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(
        (cut["start"], cut["end"]) for cut in cuts or () if cut["variant"] == variant
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
