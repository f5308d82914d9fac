"""Corpus-wide deduplication of repeated runs of lines using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window of lines
as a fingerprint. Here a window is the shortest run that qualifies as a duplicate, so two copies of
such a run are guaranteed to share a fingerprint at the same offset. Implemented in pure Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from personmonth.functions.sql import let, named_columns
from personmonth.llm.columns import DOCUMENT_KEY, stash_columns, restore_columns
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import stage

_LINES = r"split(text, '\n')"
_POSITION = "struct(doc, first_line)"


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a duplicate run: at least ``lines`` lines or at least ``n_bytes`` bytes.

    The defaults preserve short headings and sign-offs shared by many texts, but remove copied
    paragraphs.
    """

    lines: int = 3
    n_bytes: int = 200

    def __post_init__(self):
        if self.lines < 2:
            raise ValueError(
                "a run has at least two lines; use n_bytes=1 to count every line"
            )

    def reached_by(self, run: str) -> str:
        n_bytes = f"aggregate({run}, 0L, (total, line) -> total + line.n_bytes)"
        return f"(size({run}) >= {self.lines} OR {n_bytes} >= {self.n_bytes})"


def delete_repeated_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove duplicate runs from ``text`` and add their 0-based line numbers as ``deleted_lines``.

    A run is deleted if it meets ``threshold`` and an identical run starts earlier, either in a
    document with a smaller id or in the same document. Runs are matched against the original input
    and may overlap. Lines are split on ``\\n`` and compared without normalization, by length and
    64-bit hash. Blank lines are ignored when matching and are only removed inside a deleted run.

    All rows are returned. Null text stays null, and fully duplicated text becomes empty. Rows with
    the same id and text are treated as one document and get the same result. Null ids sort last.
    """
    deleted_expr = "coalesce(deleted, array())"
    return restore_columns(
        _with_deduplicated_text(docs, threshold),
        docs,
        text="cleared",
        deleted_lines=deleted_expr,
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Like :func:`delete_repeated_lines`, but add no column and drop rows that lose all words."""
    deduplicated = _with_deduplicated_text(docs, threshold).filter(
        "deleted IS NULL OR NOT emptied"
    )
    return restore_columns(deduplicated, docs, text="cleared")


def _with_deduplicated_text(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    lines = stage(_hash_lines(docs))
    runs = stage(
        _extend_seeds(lines, _find_seed_positions(_winnow(lines, threshold)), threshold)
    )
    deletions = _find_duplicate_lines(runs).join(lines, "doc")
    deletions = deletions.selectExpr(
        "doc", "deleted", "size(array_except(lines.number, deleted)) = 0 AS emptied"
    )
    rows = stash_columns(docs, doc=DOCUMENT_KEY, text="string(text)")
    remaining_lines = (
        "transform(array_except(sequence(0, size(parts) - 1), deleted), n -> parts[n])"
    )
    deduplicated_text = let("parts", _LINES, rf"array_join({remaining_lines}, '\n')")
    joined = rows.join(prepare_lookup(deletions), "doc", "left")
    return joined.selectExpr(
        "*", f"if(deleted IS NULL, text, {deduplicated_text}) AS cleared"
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc`` with the hash, number and byte size of its non-blank ``lines``."""
    line_struct = (
        "struct(xxhash64(line) AS hash, n AS number, octet_length(line) AS n_bytes)"
    )
    line_structs = (
        rf"transform({_LINES}, (line, n) -> if(line RLIKE '\\S', {line_struct}, NULL))"
    )
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text").filter(
        "text IS NOT NULL"
    )
    return keyed_docs.selectExpr(
        "doc", f"array_compact({line_structs}) AS lines"
    ).dropDuplicates(["doc"])


def _winnow(lines: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return the ``hash`` and position (``place``) of each window's leftmost minimum-hash line."""
    prefixes = (
        f"transform(sequence(1, {threshold.lines}), n -> slice(lines, start + 1, n))"
    )
    window_hashes = (
        f"get(filter({prefixes}, run -> {threshold.reached_by('run')}), 0).hash"
    )
    min_position = let(
        "hashes",
        window_hashes,
        "start + int(array_position(hashes, array_min(hashes))) - 1",
    )
    positions = f"array_distinct(array_compact(transform(lines, (unused, start) -> {min_position})))"
    return lines.selectExpr(
        "doc",
        f"inline(transform({positions}, p -> struct(lines[p].hash AS hash, p AS place)))",
    )


def _find_seed_positions(fingerprints: DataFrame) -> DataFrame:
    """Collect, per ``doc``, the positions (``seeds``) of fingerprints that repeat in the corpus."""
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    )
    positions = fingerprints.join(prepare_lookup(duplicate_hashes), "hash")
    return positions.groupBy("doc").agg(*named_columns(seeds="collect_list(place)"))


def _extend_seeds(
    lines: DataFrame, seeds: DataFrame, threshold: RunThreshold
) -> DataFrame:
    """Extend each seed in both directions into all qualifying runs of up to ``threshold.lines``.

    Identical runs are grouped by their ``content`` hash, which avoids pairwise comparisons however
    frequent a fingerprint is. A longer match has more seeds, whose overlapping extensions cover it.
    """
    max_lookback = threshold.lines - 1
    start_ranges = (
        f"transform(seeds, p -> sequence(greatest(p - {max_lookback}, 0), p))"
    )
    starts = f"array_distinct(flatten({start_ranges}))"
    lengths = f"sequence(1, least({threshold.lines}, size(lines) - start))"
    candidate_runs = f"transform({starts}, start -> transform({lengths}, n -> slice(lines, start + 1, n)))"
    run_struct = """struct(
        array_min(run.hash) AS fingerprint, xxhash64(run.hash, run.n_bytes) AS content,
        run[0].number AS first_line, element_at(run, -1).number AS last_line)"""
    runs = f"filter(flatten({candidate_runs}), run -> {threshold.reached_by('run')})"
    lines_with_seeds = lines.join(seeds, "doc")
    return lines_with_seeds.selectExpr(
        "doc", f"inline(transform({runs}, run -> {run_struct}))"
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return the ``deleted`` line numbers per ``doc``, keeping the first occurrence of each run."""
    keys = ["fingerprint", "content"]
    run_stats = runs.groupBy(*keys).agg(
        *named_columns(earliest=f"min({_POSITION})", copies="count(*)")
    )
    repeated_runs = runs.join(
        prepare_lookup(run_stats.filter("copies > 1").drop("copies")), keys
    )
    duplicates = repeated_runs.filter(f"{_POSITION} != earliest")
    line_numbers = duplicates.selectExpr(
        "doc", "explode(sequence(first_line, last_line)) AS number"
    )
    return line_numbers.groupBy("doc").agg(
        *named_columns(deleted="sort_array(collect_set(number))")
    )
