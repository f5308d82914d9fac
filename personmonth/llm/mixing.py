"""Resample the sources of a corpus to target weights using Poisson replication.

Each document's copy count is sampled independently from a hash of its id. Sources of any size
therefore never need to be collected or ranked, and sampling is deterministic across task retries.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from personmonth.functions.sql import literal, named_columns
from personmonth.llm.columns import (
    stash_columns,
    get_shuffle_partitions,
    restore_columns,
)
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import materialize

# Batch size for replicating a document. At higher rates, batches are first spread across tasks.
COPIES_PER_ROW = 64


@dataclass(frozen=True)
class Mixture:
    """Target share of the output for each ``source``.

    ``weights`` maps sources (``None`` is a valid key) to weights; unlisted sources are excluded.
    If omitted, each source is weighted by its size to the power ``1 / temperature``: 1 preserves
    the input proportions, and infinity weights all sources equally. Weights are normalized to sum
    to one over the sources present. The expected output size is ``epochs`` times the input size.
    ``size`` is a SQL expression for a document's size, such as a token count column.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    size: str = "coalesce(octet_length(text), 0) + 1"

    def __post_init__(self):
        if (
            self.temperature <= 0
            or min([self.epochs, *(self.weights or {}).values()]) < 0
        ):
            raise ValueError(
                "the temperature must be positive, and no weight or epoch negative"
            )


def compute_source_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute ``size``, ``target_weight`` and ``rate`` (mean copies per document) by ``source``.

    Null is treated as a separate source. Null or negative sizes count as zero, and a source with
    zero total size gets zero weight.
    """
    if mixture.weights is None:
        weight = f"pow(size, {literal(1 / mixture.temperature)})"
    else:
        cases = [
            f"WHEN source <=> {'NULL' if name is None else literal(name)} THEN {literal(float(w))}"
            for name, w in mixture.weights.items()
        ]
        weight = f"CASE {' '.join(cases)} ELSE 0D END" if cases else "0D"
    sizes = docs.groupBy("source").agg(
        *named_columns(size=f"sum(greatest({mixture.size}, 0))")
    )
    weighted = materialize(
        sizes.selectExpr("*", f"if(size > 0, {weight}, 0D) AS weight")
    )
    total_size, total_weight = weighted.selectExpr("sum(size)", "sum(weight)").first()
    target_weight = f"weight / {literal(total_weight or 1.0)}"
    target_size = literal(float(total_size or 0) * mixture.epochs)
    rate = f"coalesce(try_divide({target_weight} * {target_size}, size), 0D)"
    return weighted.selectExpr(
        "source", "size", f"{target_weight} AS target_weight", f"{rate} AS rate"
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), seed: int = 0
) -> DataFrame:
    """Replicate each row by a Poisson draw at its source's rate, in a global random order.

    Adds the source's ``target_weight`` and ``rate``, a 0-based ``copy_no``, and ``shuffle_key``,
    by which rows are sorted ascending within and across partitions. A fraction of about
    ``exp(-rate)`` of each source's documents is never sampled.

    The result depends on ``seed`` and the input rows, not on their partitioning. Rows with the same
    id share a random value; rows with a null id derive it from their text.
    """
    added_columns = ("target_weight", "rate", "copy_no", "shuffle_key")
    return restore_columns(
        _resample_documents(docs, mixture, seed),
        docs,
        **dict(zip(added_columns, added_columns)),
    )


def sample_mixture(
    docs: DataFrame, mixture: Mixture = Mixture(), seed: int = 0
) -> DataFrame:
    """Return the same rows and ordering as :func:`mix_sources`, with only the input columns."""
    return restore_columns(_resample_documents(docs, mixture, seed), docs)


def _resample_documents(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    rates = compute_source_rates(docs, mixture).withColumnRenamed(
        "source", "rated_source"
    )
    rates = prepare_lookup(_with_poisson_range(rates.drop("size")))
    doc_hash = f"xxhash64({seed}, doc_id, if(doc_id IS NULL, text, NULL))"
    rows = stash_columns(docs, source="source", identity=doc_hash)
    rows = rows.join(rates, rows["source"].eqNullSafe(rates["rated_source"]))
    uniform = f"(shiftrightunsigned(identity, 12) + 0.5D) / {2**52}"
    sampled = rows.selectExpr(
        "*", f"{_accumulate_poisson_terms(f'{uniform} * mass')}.below AS n_copies"
    )

    if rates.filter(f"rate > {COPIES_PER_ROW}").isEmpty():
        batches = _explode_copy_batches(sampled)
    else:
        high_rate_batches = _explode_copy_batches(
            sampled.filter(f"rate > {COPIES_PER_ROW}")
        )
        high_rate_batches = high_rate_batches.repartition(
            get_shuffle_partitions(docs), "identity", "first_copy"
        )
        batches = _explode_copy_batches(
            sampled.filter(f"rate <= {COPIES_PER_ROW}")
        ).union(high_rate_batches)
    last_copy = f"least(first_copy + {COPIES_PER_ROW}, n_copies) - 1"
    copies = batches.selectExpr(
        "*", f"explode(sequence(first_copy, {last_copy})) AS copy_no"
    )
    return _sort_by_shuffle_key(
        copies.selectExpr("*", "xxhash64(identity, copy_no) AS shuffle_key")
    )


def _with_poisson_range(rates: DataFrame) -> DataFrame:
    """Add bounds ``fewest`` and ``most`` that cover the full Poisson ``mass`` up to rounding."""
    with_bounds = rates.selectExpr(
        "*",
        "greatest(floor(rate - 9 * sqrt(rate)), 0L) AS fewest",
        "ceil(rate + 9 * sqrt(rate)) + 12 AS most",
    )
    return with_bounds.selectExpr(
        "*", f"{_accumulate_poisson_terms('0D')}.total AS mass"
    )


def _accumulate_poisson_terms(target_mass: str) -> str:
    """Build SQL for the Poisson sum (``total``) and the count reaching ``target_mass`` (``below``).

    Terms are scaled relative to the first to avoid underflow and overflow at any rate.
    """
    next_term = "walk.term * rate / (k + 1)"
    return f"""aggregate(
        sequence(fewest, most),
        struct(1D AS term, 1D AS total, fewest AS below),
        (walk, k) -> struct(
            {next_term} AS term,
            walk.total + {next_term} AS total,
            walk.below + int(walk.total < {target_mass}) AS below))"""


def _explode_copy_batches(sampled: DataFrame) -> DataFrame:
    batch_starts = (
        f"if(n_copies > 0, sequence(0L, n_copies - 1, {COPIES_PER_ROW}), array())"
    )
    return sampled.selectExpr("*", f"explode({batch_starts}) AS first_copy")


def _sort_by_shuffle_key(rows: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. It is uniform, so range partitioning needs no sampling."""
    n_partitions = get_shuffle_partitions(rows)
    partition_id = (
        f"int(shiftright((shiftright(shuffle_key, 32) + {2**31}) * {n_partitions}, 32))"
    )
    partitioned = rows.selectExpr("*", f"{partition_id} AS part").repartitionById(
        n_partitions, "part"
    )
    return partitioned.sortWithinPartitions("shuffle_key")
