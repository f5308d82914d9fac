"""BPE encoding and decoding of a corpus, with long texts encoded by tree concatenation.

Long texts are recursively bisected into short leaves, ignoring word boundaries. The leaves are
repartitioned across the cluster, encoded in parallel and merged pairwise, re-encoding only a small
window around each boundary. Short texts are encoded as a single leaf, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personmonth.functions.sql import named_columns
from personmonth.llm.columns import (
    stash_columns,
    get_shuffle_partitions,
    restore_columns,
)
from personmonth.llm.text_arrays import lengths_to_offsets, slices_by_size, text_slices
from personmonth.llm.token_tree import (
    TOKEN_IDS_TYPE,
    Codec,
    merge_encodings,
    bisect_text,
)
from personmonth.operators.staging import stage
from personmonth.sources.storage import Folder

LEAF_CHARS = 32_768
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_TEXT_BYTES_PER_BATCH = 1024 * 1024
_IDS_PER_BATCH = 500_000
_RESULT_SCHEMA = "ids array<int>, decoded string"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition from the ``tokenizers`` library, broadcast to the executors."""

    shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a tokenizer file from a local path or Spark-readable URI, enforcing a size limit."""
        parent, _, name = path.rpartition("/")
        folder = Folder(
            spark, parent if "://" in path else Path(path).resolve().parent.as_uri()
        )
        if (folder / name).usage()[1] > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        return cls(spark.sparkContext.broadcast({"definition": folder.read_text(name)}))

    def codec(self) -> Codec:
        """Return this worker's codec, whose word cache is reused across tasks."""
        return self.shared.value.setdefault(
            "codec", Codec(self.shared.value["definition"])
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add the token ``ids`` of each row's ``text``, identical to encoding it in a single pass.

    No special tokens are added, and nothing is truncated or padded. Null text yields no ids.
    Duplicate rows are preserved, and no id column is required.
    """
    return restore_columns(
        _tokenize(docs, vocabulary, leaf_chars, False), docs, ids="found.ids"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Encode and decode on the same worker. Equivalent to :func:`encode` then :func:`decode`."""
    tokenized = _tokenize(docs, vocabulary, leaf_chars, True)
    return restore_columns(tokenized, docs, ids="found.ids", decoded="found.decoded")


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary.codec()
        for ids in batches:
            sizes = pc.list_value_length(ids).fill_null(0).to_numpy() + 1
            yield from (
                codec.decode_all(ids[chunk])
                for chunk in slices_by_size(sizes, _IDS_PER_BATCH)
            )

    with_text = stash_columns(rows, ids="ids").withColumn("decoded", decode_ids("ids"))
    return restore_columns(with_text, rows, decoded="decoded")


def _tokenize(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int, with_decoded: bool
) -> DataFrame:
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    rows = stash_columns(docs)
    text_col = rows.columns[[name.lower() for name in docs.columns].index("text")]
    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    is_long = F.coalesce(F.octet_length(text_col), F.lit(0)) > leaf_chars
    short_docs = rows.filter(~is_long).withColumn(
        "found", _encode_leaves(text, vocabulary, with_decoded)
    )

    # Stage the nondeterministic row ids before using them, so task retries cannot change them.
    long_docs = stage(
        rows.filter(is_long).withColumn("row_no", F.monotonically_increasing_id())
    )
    n_partitions = get_shuffle_partitions(docs)
    leaves = long_docs.select(
        "row_no",
        F.posexplode(_split_into_leaves(text, leaf_chars)).alias("place", "leaf"),
    )
    leaves = leaves.repartition(n_partitions, "row_no", "place")
    leaves = leaves.withColumn(
        "ids", _encode_leaves(F.col("leaf"), vocabulary, False)["ids"]
    )
    leaves_expr = (
        "sort_array(collect_list(struct(place, char_length(leaf) AS n_chars, ids)))"
    )
    grouped = (
        leaves.repartition(n_partitions, "row_no")
        .groupBy("row_no")
        .agg(*named_columns(leaves=leaves_expr))
    )
    joined = long_docs.join(grouped.hint("merge"), "row_no")
    result_col = _merge_leaves(text, vocabulary, with_decoded).alias("found")
    return short_docs.union(joined.select(*rows.columns, result_col))


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    @F.arrow_udf("array<string>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for doc in texts:
                yield pa.array(
                    [bisect_text(doc.as_py(), leaf_chars)], pa.list_(pa.string())
                )

    return split_texts(text)


def _encode_leaves(text: Column, vocabulary: Vocabulary, with_decoded: bool) -> Column:
    @F.arrow_udf(_RESULT_SCHEMA)
    def encode_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary.codec()
        for texts in batches:
            for chunk in text_slices(texts, _TEXT_BYTES_PER_BATCH):
                yield _build_result_array(
                    codec.encode_all(texts[chunk]), codec, with_decoded
                )

    return encode_leaves(text)


def _merge_leaves(text: Column, vocabulary: Vocabulary, with_decoded: bool) -> Column:
    @F.arrow_udf(_RESULT_SCHEMA)
    def merge_leaves(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codec = vocabulary.codec()
        for texts, leaf_lists in batches:
            for doc, leaves in zip(texts, leaf_lists):
                _, n_chars, ids = leaves.values.flatten()
                full_text, offsets = doc.as_py(), lengths_to_offsets(n_chars.to_numpy())
                parts = [full_text[start:end] for start, end in pairwise(offsets)]
                _, merged = merge_encodings(
                    parts, ids.to_numpy(zero_copy_only=False), codec.encode
                )
                yield _build_result_array(
                    pa.array([merged], TOKEN_IDS_TYPE), codec, with_decoded
                )

    return merge_leaves(text, "leaves")


def _build_result_array(
    ids: pa.ListArray, codec: Codec, with_decoded: bool
) -> pa.StructArray:
    decoded = codec.decode_all(ids) if with_decoded else pa.nulls(len(ids), pa.string())
    # Arrow's pool would otherwise retain memory from temporary arrays, more than the codec uses.
    pa.default_memory_pool().release_unused()
    return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
