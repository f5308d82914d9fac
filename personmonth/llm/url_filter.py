"""URL allowlists and blocklists, stored as a trie of reversed host labels and then path segments."""

import pickle
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.functions.sql import literal
from personmonth.llm.columns import stash_columns, restore_columns

VERDICTS = ("allow", "block")

# Maximum pickled size of the broadcast trie, enough for about a million rules.
MAX_TRIE_BYTES = 64 * 1024 * 1024

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A slash is a safe sentinel key because no host label or path segment contains one. On a host node
# it maps to the path trie; on a path node, to its rules, keyed by the next segment's prefix.
_PATH_SUBTREE_KEY = "/"


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested dictionaries for pairs of a verdict and a rule such as ``example.com/en/``.

    A rule without a path fits every path, even none. A rule that is given both verdicts blocks.
    """
    root: dict = {}
    for verdict, rule in rules:
        host, slash, rest = rule.partition("/")
        if verdict not in VERDICTS or not host:
            raise ValueError(
                f"not a verdict with a host and path: {verdict!r}, {rule!r}"
            )
        host = host.translate(_LOWER_CASE_TABLE)
        path = slash + rest
        *segments, prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATH_SUBTREE_KEY,
            *segments,
            _PATH_SUBTREE_KEY,
        ):
            node = node.setdefault(key, {})
        node[prefix] = max(node.get(prefix, ()), (host + path, verdict))
    return root


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the longest matching rule and its verdict, or None. Block rules win ties."""
    matches = _iter_matching_rules(trie, host, path.split("/"))
    return max(
        matches, key=lambda match: (len(match[0]), match[1], match[0]), default=None
    )


def _iter_matching_rules(
    node: dict, host: str, segments: list[str]
) -> Iterator[tuple[str, str]]:
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        path_node = node.get(_PATH_SUBTREE_KEY)
        for segment in segments:
            if path_node is None:
                break
            rules = path_node.get(_PATH_SUBTREE_KEY, {})
            if len(rules) <= len(segment):
                yield from (
                    rule for prefix, rule in rules.items() if segment.startswith(prefix)
                )
            else:
                yield from filter(
                    None, (rules.get(segment[:n]) for n in range(len(segment) + 1))
                )
            path_node = path_node.get(segment)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    default: str = "allow",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, matching ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased,
    and the path from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. A rule matches its host and all subdomains by path prefix, and the longest match wins.
    If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    Rows are evaluated independently, so a hot host causes no skew. The trie is broadcast; a
    ``ValueError`` is raised if its pickled size exceeds ``max_trie_bytes``.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    trie = build_trie(rules)
    if (n_bytes := len(pickle.dumps(trie))) > max_trie_bytes:
        raise ValueError(
            f"the rules take {n_bytes} bytes, and at most {max_trie_bytes} are sent"
        )
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)
    match_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        host_path_pairs = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                find_longest_match(broadcast_trie.value, *pair)
                for pair in host_path_pairs
            ],
            match_type,
        )

    host, path = (
        f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH}', {n})" for n in (1, 2)
    )
    host = f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    matched_df = stash_columns(pages, host=host, path=path).withColumn(
        "found", match_rules("host", "path")
    )
    verdict = f"coalesce(found.verdict, {literal(default)})"
    return restore_columns(
        matched_df, pages, host="host", path="path", rule="found.rule", verdict=verdict
    )
