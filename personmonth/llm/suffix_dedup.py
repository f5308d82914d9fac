"""Find all long repeated substrings in a corpus using longest-previous-factor arrays.

A global suffix array would shuffle one row per byte. Instead, suffixes are bucketed by an anchor
within their first ``min_length`` bytes, so suffixes that share those bytes land in the same bucket.
Adjacent suffixes usually have the same anchor and are shuffled together as one *piece*.

1. Each piece is represented by hashes of its anchor and content. Most pieces are the only one in
   their bucket, so they contain no repeats and their bytes are never shuffled.
2. Identical pieces are deduplicated, keeping the first occurrence as the representative.
3. The distinct pieces in each bucket are joined to their text, and a suffix array is built for each
   block of whole buckets. Its longest previous factors identify substrings that also occur earlier;
   reversing the position order identifies those that also occur later.
4. A skewed bucket with too many distinct pieces, such as a common passage in many contexts, is
   split again with longer anchors. Once the anchor spans the whole substring, all substrings in a
   bucket are identical, so this terminates and no task ever holds more than one block.

Repeated word sequences are found the same way, using word hashes instead of bytes.
"""

import math
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from personmonth.functions.sql import let, named_columns
from personmonth.llm.columns import (
    DOCUMENT_KEY,
    stash_columns,
    get_shuffle_partitions,
    restore_columns,
)
from personmonth.llm.suffix_arrays import (
    RANKED_BYTES,
    group_by_anchor,
    longest_previous_factors,
    build_suffix_array,
)
from personmonth.llm.text_arrays import (
    BLOCK_BYTES,
    lengths_to_offsets,
    expand_run_lengths,
    text_batches,
)
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import run_concurrently, stage

MIN_LENGTH = 400
MAX_BUCKET_PIECES = 128

# Approximate total size in bytes of the prefixes sorted in one block.
_SORT_BLOCK_BYTES = 16 * 1024 * 1024
_SLACK_DIVISOR = 16

_EMPTY_SPANS = "cast(array() AS array<struct<start: int, end: int>>)"
_CONTENT_KEYS = ["anchor", "digest"]
_POSITION = "struct(id, variant, start, origin, n_starts)"


@dataclass(frozen=True)
class _Unit:
    """The unit in which substrings are measured: bytes or words.

    ``encode`` converts a text to ``width`` bytes per unit on the executors. ``split`` is a SQL
    expression that splits ``text`` into ``units``, and ``cut`` is a SQL template that extracts
    ``count`` units starting at ``first`` as text. ``spans`` is the output column name suffix.
    """

    spans: str
    width: int
    encode: Callable[[bytes], bytes | array]
    split: str
    cut: str


def _hash_words(text: bytes) -> array:
    return array("Q", map(xxh3_64_intdigest, text.split()))


_BYTE_UNIT = _Unit(
    "spans", 1, bytes, split="text", cut="substring(units, {first}, {count})"
)
_WORD_UNIT = _Unit(
    "word_spans",
    8,
    _hash_words,
    split=r"regexp_extract_all(string(text), '\\S+', 0)",
    cut="binary(array_join(slice(units, {first}, {count}), ' '))",
)


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
    min_words: int | None = None,
) -> DataFrame:
    """Add two sorted arrays of maximal ``(start, end)`` UTF-8 byte spans that mark repeated text.

    ``repeated_spans`` covers substrings of ``min_length`` bytes that also occur anywhere else.
    ``later_spans`` covers those that also occur earlier: in a document with a smaller id, or at a
    smaller offset in the same one. Matches may overlap but never cross document boundaries.

    Byte matching can miss passages of short words or rewrapped text. Setting ``min_words`` adds
    ``repeated_word_spans`` and ``later_word_spans``, the equivalents for sequences of that many
    words, given as word offsets. Words are split on ASCII whitespace and compared by hash.

    Null or short texts have no spans. Rows with the same id and text count as repeats of each
    other, but neither counts as later. Null ids sort last. Whole pieces are treated as duplicates
    if two 64-bit hashes match; everything else is compared byte by byte. ``max_bucket_pieces``
    affects only the execution plan.
    """
    lengths = {_BYTE_UNIT: min_length} | (
        {} if min_words is None else {_WORD_UNIT: min_words}
    )
    span_cols = [
        f"{prefix}_{unit.spans}" for unit in lengths for prefix in ("repeated", "later")
    ]
    span_exprs = {name: f"coalesce({name}, {_EMPTY_SPANS})" for name in span_cols}
    return restore_columns(
        _with_spans(docs, lengths, max_bucket_pieces), docs, **span_exprs
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, keep_first: bool = True
) -> DataFrame:
    """Remove repeats (see :func:`find_repeats`) from ``text`` and list them in ``removed_spans``.

    Removes only later occurrences if ``keep_first`` is set, and all occurrences otherwise.
    Partially covered characters are removed too, so the text stays valid UTF-8. Nulls stay null.
    """
    spans_col = "later_spans" if keep_first else "repeated_spans"
    valid_utf8_expr = (
        r"regexp_replace(make_valid_utf8(part), '^\\uFFFD{1,3}|\\uFFFD\\z', '')"
    )
    parts_expr = f"transform({split_around_spans(spans_col)}, part -> if(is_valid_utf8(part), part, {valid_utf8_expr}))"
    return restore_columns(
        _with_spans(docs, {_BYTE_UNIT: min_length}, MAX_BUCKET_PIECES),
        docs,
        text=f"if({spans_col} IS NULL, text, array_join({parts_expr}, ''))",
        removed_spans=f"coalesce({spans_col}, {_EMPTY_SPANS})",
    )


def split_around_spans(spans_col: str) -> str:
    """Build SQL for the substrings of ``text`` before, between and after the given byte spans."""
    start_expr = f"coalesce(get({spans_col}, gap - 1).end, 0)"
    end_expr = f"coalesce(get({spans_col}, gap).start, length(bytes))"
    part_expr = f"string(substring(bytes, {start_expr} + 1, {end_expr} - {start_expr}))"
    parts_expr = f"transform(sequence(0, size({spans_col})), gap -> {part_expr})"
    return let("bytes", "binary(coalesce(text, ''))", parts_expr)


def _with_spans(
    docs: DataFrame, lengths: dict[_Unit, int], max_pieces: int
) -> DataFrame:
    if min(*lengths.values(), max_pieces) < 1:
        raise ValueError("min_length, min_words and max_bucket_pieces must be positive")
    df = stash_columns(docs, doc=DOCUMENT_KEY, text="string(text)")
    texts = df.selectExpr("doc.*", "0 AS origin", "binary(text) AS text")
    searches = [
        partial(_find_spans, texts, unit, lengths[unit], max_pieces) for unit in lengths
    ]
    for spans_df in run_concurrently(docs.sparkSession, *searches):
        df = df.join(spans_df, "doc", "left")
    return df


def _find_spans(
    texts: DataFrame, unit: _Unit, length: int, max_pieces: int
) -> DataFrame:
    """Build a lookup table of the repeated and later spans for each ``doc`` with repeats."""
    runs_df = reduce(
        DataFrame.union, _find_repeated_starts(texts, unit, length, max_pieces)
    )
    intervals_df = runs_df.selectExpr(
        "struct(id, variant) AS doc",
        "later",
        "start",
        f"start + n_starts + {length - 1} AS end",
    )
    span_exprs = {
        f"repeated_{unit.spans}": _merge_spans("true"),
        f"later_{unit.spans}": _merge_spans("later"),
    }
    return prepare_lookup(intervals_df.groupBy("doc").agg(*named_columns(**span_exprs)))


def _merge_spans(condition: str) -> str:
    """Build a SQL aggregate that merges overlapping or adjacent intervals matching ``condition``.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    intervals = f"collect_set(if({condition}, struct(start, end), NULL))"
    starts, ends = (f"sort_array({intervals}.{field})" for field in ("start", "end"))
    merge_expr = """zip_with(
        filter(starts, (at, n) -> n = 0 OR at > ends[n - 1]),
        filter(ends, (at, n) -> n = size(ends) - 1 OR at < starts[n + 1]),
        (a, b) -> struct(a AS start, b AS end))"""
    return let("starts", starts, let("ends", ends, merge_expr))


def _find_repeated_starts(
    texts: DataFrame, unit: _Unit, length: int, max_pieces: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs of ``n_starts`` repeated substrings beginning at ``start``.

    ``later`` flags runs that repeat an earlier occurrence. Each row of ``texts`` is a segment of
    the document (``id``, ``variant``) starting at unit offset ``origin``.
    """
    slack = max(min(length // 2, length - RANKED_BYTES // unit.width), 0)
    while True:
        pieces = _find_pieces_with_shared_anchor(texts, unit, length, slack)
        distinct_df = stage(
            pieces.groupBy(*_CONTENT_KEYS).agg(
                *named_columns(first=f"min({_POSITION})", copies="count(*)")
            )
        )
        duplicates_df = _with_first_occurrence(pieces, distinct_df, max_pieces)
        yield duplicates_df.selectExpr(
            "id", "variant", "start", "n_starts", f"{_POSITION} != first AS later"
        )
        if not slack:
            return
        collisions_df = stage(
            _with_piece_text(
                stage(_find_anchor_collisions(distinct_df, max_pieces)),
                texts,
                unit,
                length,
            )
        )
        suffix_counts = dict(collisions_df.groupBy("crowded").sum("n_starts").collect())
        if False in suffix_counts:
            yield _match_in_blocks(
                collisions_df.filter("NOT crowded"), suffix_counts[False], unit, length
            )
        if True not in suffix_counts:
            return
        texts = collisions_df.filter("crowded").selectExpr(
            "id", "variant", "start AS origin", "text"
        )
        slack //= _SLACK_DIVISOR


def _find_pieces_with_shared_anchor(
    texts: DataFrame, unit: _Unit, length: int, slack: int
) -> DataFrame:
    """Split the texts into pieces and return those whose anchor occurs more than once."""
    schema = "id long, variant int, origin int, start int, n_starts int, anchor long, digest long"
    eligible_df = texts.filter(f"length(text) >= {length}")
    split_batches = partial(_split_into_pieces, unit=unit, length=length, slack=slack)
    pieces = stage(eligible_df.mapInArrow(split_batches, schema))
    shared_anchors_df = (
        pieces.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return stage(pieces.join(prepare_lookup(shared_anchors_df), "anchor"))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], unit: _Unit, length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, 8 * BLOCK_BYTES):
        row_ids = []
        starts = []
        counts = []
        anchors = []
        digests = []
        for row_id, encoded in enumerate(map(unit.encode, batch["text"].to_pylist())):
            for offset in range(0, len(encoded) - length + 1, BLOCK_BYTES):
                chunk = encoded[offset : offset + BLOCK_BYTES + length - 1]
                boundaries, anchor_positions = (
                    arr.tolist() for arr in group_by_anchor(chunk, length, slack)
                )
                for start, end, anchor_pos in zip(
                    boundaries, boundaries[1:], anchor_positions
                ):
                    starts.append(offset + start)
                    counts.append(end - start)
                    anchors.append(
                        xxh3_64_intdigest(
                            chunk[anchor_pos : anchor_pos + length - slack], 1
                        )
                    )
                    digests.append(xxh3_64_intdigest(chunk[start : end + length - 1]))
                row_ids += [row_id] * len(anchor_positions)
        source_rows = batch.drop_columns("text").take(np.array(row_ids, np.int64))
        piece_cols = {
            "start": source_rows["origin"].to_numpy() + np.array(starts, np.int32),
            "n_starts": np.array(counts, np.int32),
            "anchor": np.array(anchors, np.uint64).view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
        }
        yield pa.record_batch(
            [*source_rows.columns, *piece_cols.values()],
            [*source_rows.schema.names, *piece_cols],
        )


def _with_first_occurrence(
    pieces: DataFrame, distinct_df: DataFrame, max_pieces: int
) -> DataFrame:
    """Join duplicated pieces to their first occurrence. The few hot keys bypass the shuffle."""
    hot_keys_df = prepare_lookup(distinct_df.filter(f"copies > {max_pieces}"))
    rare_keys_df = distinct_df.filter(f"copies BETWEEN 2 AND {max_pieces}").hint(
        "merge"
    )
    remaining_df = pieces.join(hot_keys_df, _CONTENT_KEYS, "left_anti")
    return pieces.join(hot_keys_df, _CONTENT_KEYS).unionByName(
        remaining_df.join(rare_keys_df, _CONTENT_KEYS)
    )


def _find_anchor_collisions(distinct_df: DataFrame, max_pieces: int) -> DataFrame:
    """Return the first occurrence of each piece that shares its anchor with a different piece."""
    buckets_df = distinct_df.groupBy("anchor").count().filter("count > 1")
    buckets_df = buckets_df.selectExpr("anchor", f"count > {max_pieces} AS crowded")
    return distinct_df.join(prepare_lookup(buckets_df), "anchor").select(
        "anchor", "crowded", "first.*"
    )


def _with_piece_text(
    pieces: DataFrame, texts: DataFrame, unit: _Unit, length: int
) -> DataFrame:
    """Add each piece's ``text``, shuffling only the texts that contain one of the pieces."""
    join_keys = ["id", "variant", "origin"]
    aggs = named_columns(
        wanted="collect_list(struct(anchor, crowded, start, n_starts))"
    )
    matched_df = texts.join(
        prepare_lookup(pieces.select(*join_keys).distinct()), join_keys, "left_semi"
    )
    joined_df = matched_df.join(
        pieces.groupBy(*join_keys).agg(*aggs).hint("merge"), join_keys
    )
    slice_expr = unit.cut.format(
        first="piece.start - origin + 1", count=f"piece.n_starts + {length - 1}"
    )
    pieces_expr = (
        f"transform(wanted, piece -> struct(piece AS piece, {slice_expr} AS bytes))"
    )
    pieces = joined_df.selectExpr(
        "id", "variant", f"inline({let('units', unit.split, pieces_expr)})"
    )
    return pieces.selectExpr("id", "variant", "piece.*", "bytes AS text").distinct()


def _match_in_blocks(
    pieces: DataFrame, n_suffixes: int, unit: _Unit, length: int
) -> DataFrame:
    n_partitions = get_shuffle_partitions(pieces)
    n_blocks = n_partitions * math.ceil(
        n_suffixes * max(length * unit.width, 100) / _SORT_BLOCK_BYTES / n_partitions
    )
    blocks_df = pieces.selectExpr("*", f"int(pmod(anchor, {n_blocks})) AS block")
    grouped = blocks_df.repartitionById(n_partitions, "block").groupBy("block")
    schema = "id long, variant int, start int, n_starts int, later boolean"
    return grouped.applyInArrow(lambda block: _match_block(block, unit, length), schema)


def _match_block(block: pa.Table, unit: _Unit, length: int) -> pa.Table:
    """Find runs of suffixes in a block whose first ``length`` units also occur earlier or later."""
    # Concatenate the pieces in corpus order so that local offsets sort like corpus positions.
    pieces = block.sort_by([(name, "ascending") for name in ("id", "variant", "start")])
    n_starts = pieces["n_starts"].to_numpy()
    piece_ids, offsets = expand_run_lengths(n_starts)
    starts = lengths_to_offsets(n_starts + length - 1)[piece_ids] + offsets
    text = b"".join(map(unit.encode, pieces["text"].to_pylist()))
    depth = length * unit.width
    order, lcp = build_suffix_array(text, starts * unit.width, depth)

    def find_runs(positions: np.ndarray, later: bool) -> pa.Table:
        matched = np.sort(order[longest_previous_factors(positions, lcp) >= depth])
        run_starts = np.flatnonzero(
            (np.diff(matched, prepend=-2) > 1) | (offsets[matched] == 0)
        )
        source_rows = pieces.select(["id", "variant", "start"]).take(
            piece_ids[matched[run_starts]]
        )
        run_cols = {
            "start": source_rows["start"].to_numpy()
            + offsets[matched[run_starts]].astype(np.int32),
            "n_starts": np.diff(run_starts, append=len(matched)).astype(np.int32),
            "later": np.full(len(run_starts), later),
        }
        return pa.table(
            {"id": source_rows["id"], "variant": source_rows["variant"], **run_cols}
        )

    return pa.concat_tables(
        [find_runs(order, later=True), find_runs(-order, later=False)]
    )
