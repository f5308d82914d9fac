"""Fuzzy matching of strings within edit distance 2, without a cross join.

If a reference string is split into three segments, two edits leave at least one intact. Strings are
therefore compared only if they share a segment at a compatible offset (Li et al., "Pass-Join", 2011).

A frequent segment, such as a common label suffix, would still produce too many candidate pairs.
Removing that segment leaves a matching pair within two edits, so oversized buckets are repeatedly
trimmed and split in the same way until they are small. No matches are missed.
"""

from functools import reduce

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import stage

MAX_EDITS = 2
MAX_PAIRS_PER_BUCKET = 4096

_N_PIECES = MAX_EDITS + 1

# Segment reference strings by their own length, and query strings by every length they could match.
_LENGTH_GAPS = f"explode(if(known, array(0), sequence(-{MAX_EDITS}, {MAX_EDITS})))"

# Possible offsets of an intact segment. The first is fixed and the last shifts by the length
# difference. The middle segment matters only if each of the others contains exactly one edit.
_PLACEMENTS = """inline(concat(
    array(struct(0 AS piece, 0 AS shift), struct(2 AS piece, gap AS shift)),
    transform(
        if(known, array(0), sequence(greatest(gap - 1, -1), least(gap + 1, 1))),
        moved -> struct(1 AS piece, moved AS shift)
    )
))"""


def find_fuzzy_matches(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_pairs_per_bucket: int = MAX_PAIRS_PER_BUCKET,
) -> DataFrame:
    """Pair each query ``text`` with every reference ``match`` at edit ``distance`` 2 or less.

    Both inputs must have a single column of distinct strings. An edit inserts, deletes or
    substitutes one code point.
    """
    texts_df = query_df.toDF("text").selectExpr("text", "false AS known")
    texts_df = texts_df.union(
        reference_df.toDF("text").selectExpr("text", "true AS known")
    )
    pending_df = texts_df.selectExpr(
        "*", "0L AS bucket", "text AS rest", f"{_LENGTH_GAPS} AS gap"
    )
    # Few reference strings differ in fewer characters than there are segments, so do not split those.
    bucket_aggs = named_columns(
        n_pairs="double(count_if(known)) * count_if(NOT known)",
        divisible=f"count_if(known) > 1 AND max(length(rest) - gap) >= {_N_PIECES}",
    )
    candidate_dfs = []
    while True:
        entries_df = _split_buckets(pending_df)
        shared_buckets_df = (
            entries_df.groupBy("bucket")
            .agg(*bucket_aggs)
            .filter("n_pairs > 0")
            .selectExpr(
                "bucket", f"divisible AND n_pairs > {max_pairs_per_bucket} AS crowded"
            )
        )
        entries_df = stage(entries_df.join(prepare_lookup(shared_buckets_df), "bucket"))
        candidate_dfs.append(entries_df.filter("NOT crowded"))
        oversized_df = entries_df.filter("crowded")
        if oversized_df.isEmpty():
            return _compute_edit_distances(reduce(DataFrame.union, candidate_dfs))
        pending_df = _trim_common_affixes(oversized_df).distinct()


def _trim_common_affixes(entries_df: DataFrame) -> DataFrame:
    """Trim the prefix and suffix shared by a bucket's reference strings, which add no selectivity.

    Trimming equal lengths from the same end of two strings never increases their edit distance. One
    character of each affix is kept so that the shortest query string is long enough to trim equally.
    """

    def prefix_trim_length(text_expr: str) -> str:
        char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (a, b) -> a = b)"
        return f"int(greatest(array_position({char_matches}, false) - 2, 0))"

    affix_aggs = named_columns(
        head=prefix_trim_length("rest"), tail=prefix_trim_length("reverse(rest)")
    )
    trimmed_cols = named_columns(
        rest="substr(rest, head + 1, length(rest) - head - tail)"
    )
    trim_lengths_df = prepare_lookup(
        entries_df.filter("known").groupBy("bucket").agg(*affix_aggs)
    )
    return entries_df.join(trim_lengths_df, "bucket").select(
        "text", "known", "gap", "bucket", *trimmed_cols
    )


def _split_buckets(entries_df: DataFrame) -> DataFrame:
    """Assign each entry to one bucket per segment position and remove the segment from ``rest``."""
    target_length = "(length(rest) - gap)"
    segment_bounds = named_columns(
        start=f"int({target_length} * piece div {_N_PIECES}) + shift",
        stop=f"int({target_length} * (piece + 1) div {_N_PIECES}) + shift",
    )
    bucket_cols = named_columns(
        bucket=f"xxhash64(bucket, {target_length}, piece, substr(rest, start + 1, stop - start))",
        rest="concat(left(rest, start), substr(rest, stop + 1))",
    )
    return (
        entries_df.selectExpr("*", _PLACEMENTS)
        .select("*", *segment_bounds)
        .filter(f"{target_length} >= 0 AND start >= 0 AND stop <= length(rest)")
        .select("text", "known", "gap", *bucket_cols)
    )


def _compute_edit_distances(entries_df: DataFrame) -> DataFrame:
    query_df = entries_df.filter("NOT known").select("bucket", "text")
    reference_df = entries_df.filter("known").selectExpr("bucket", "text AS match")
    return (
        query_df.join(reference_df, "bucket")
        .selectExpr(
            "text", "match", f"levenshtein(text, match, {MAX_EDITS}) AS distance"
        )
        .filter("distance >= 0")
        .distinct()
    )
