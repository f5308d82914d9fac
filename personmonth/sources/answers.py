"""Parse stored JSON responses from the statistics APIs in the JVM, using explicit schemas.

Nearly every response matches one of two known schemas and is parsed into records in a single pass.
Only the rest go through a schemaless fallback, which distinguishes malformed JSON from API errors
and recovers records whose sibling fields have unexpected types.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.functions.sql import is_in, let, literal, named_columns
from personmonth.operators.joins import prepare_lookup
from personmonth.schemas import RESPONSES
from personmonth.sources.files import read_files_with_ids
from personmonth.sources.storage import Folder
from personmonth.sources.tables import create_overwrite_writer

NEWEST_FIRST = "fetched_at DESC, response_id DESC"

# Outcomes of requests that must be retried. The other outcomes are 'ok' and 'code_list'.
FAILED_OUTCOMES = ("failed_call", "bad_json", "no_data")

_RESPONSE_COLUMNS = ("response_id", "fetched_at")

# Spark's JSON parsers stop after the first value and ignore trailing content. In this wrapper, the
# sentinels are the first and third array elements only if the body is exactly one value. A body
# cannot spoof the sentinel, because it contains the body's own hash.
_SENTINEL_EXPR = """concat('{"mark":', xxhash64(body), '}')"""
_WRAPPED_BODY_EXPR = f"""concat('{{"documents":[', {_SENTINEL_EXPR}, ',', body, ',', {_SENTINEL_EXPR}, ']}}')"""
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit'
)"""
# This heuristic only determines which of the two schemas is tried first.
_RESULTS_LOOK_LIKE_ARRAY = r"""regexp_extract(body, r'"Results"\s*:\s*(.)', 1) = '['"""
_HAS_ALPHANUMERIC_ESCAPE = r"(contains(body, r'\u00') AND body RLIKE r'\\u00[3-7]')"

_LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class RecordArraySpec:
    """The location and schema of the record array in a response.

    Attributes:
        member: The name of the array field in ``Results``.
        element: The array's element type, as a DDL string.
        enveloped: Whether ``Results`` is nested in the ``BEAAPI`` envelope, where it is either
            an object or an array of which only the first element is used.
        count: A SQL expression for the record count, with ``{}`` as a placeholder for the array.
    """

    member: str
    element: str
    enveloped: bool = True
    count: str = "array_size({})"


KLEMS_RECORDS = RecordArraySpec(
    "Data",
    "struct<Year: string, Industry: string, IndustrYDescription: string, DataValue: string>",
)
USE_RECORDS = RecordArraySpec(
    "Data",
    "struct<Year: string, RowCode: string, RowDescr: string, ColCode: string, DataValue: string>",
)
CODE_LIST = RecordArraySpec("ParamValue", "struct<Key: string, Desc: string>")
SERIES = RecordArraySpec(
    "series",
    "struct<seriesID: string, data: array<struct<year: string, period: string, value: string>>>",
    enveloped=False,
    count="aggregate({}, 0, (n, series) -> n + coalesce(array_size(series.data), 0))",
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``, shuffling only the rows with a duplicated ID."""
    duplicate_ids = prepare_lookup(
        count_response_copies(responses).filter("n_copies > 1").select("response_id")
    )
    deduped_df = responses.join(
        duplicate_ids, "response_id", "left_semi"
    ).dropDuplicates(["response_id"])
    return responses.join(duplicate_ids, "response_id", "left_anti").union(deduped_df)


def count_response_copies(responses: DataFrame) -> DataFrame:
    """Count the rows per ``response_id`` as ``n_copies``, without reading response bodies."""
    return responses.groupBy("response_id").agg(*named_columns(n_copies="count(*)"))


def adjust_counts_for_duplicates(
    counts: DataFrame, column: str, responses: DataFrame
) -> DataFrame:
    """Divide a per-``response_id`` count that includes duplicates by the number of copies."""
    joined_df = counts.join(count_response_copies(responses), "response_id", "left")
    return joined_df.withColumn(column, F.expr(f"{column} div n_copies")).drop(
        "n_copies"
    )


def parse_responses(responses: DataFrame, spec: RecordArraySpec) -> DataFrame:
    """Parse each response into ``records``, ``n_records`` and an ``outcome``.

    Only well-formed bodies with status 200 yield records. Materialize the result before filtering
    it, or Catalyst will repeat the parsing inside the filter.
    """
    is_single_value = _parse_with_sentinels_expr(
        "string", f"{{}} = {_SENTINEL_EXPR}", "true"
    )
    needs_fallback = f"if(status = 200 AND regular IS NULL, {is_single_value}, NULL)"
    n_records = f"bigint(coalesce({spec.count.format('records')}, 0))"
    outcome = f"""CASE
        WHEN NOT status <=> 200 THEN 'failed_call'
        WHEN {n_records} > 0 THEN 'ok'
        WHEN irregular IS NULL THEN 'bad_json'
        WHEN {_fallback_records_expr(CODE_LIST)} IS NOT NULL THEN 'code_list'
        ELSE 'no_data'
    END"""
    return (
        responses.selectExpr(
            "*", f"if(status = 200, {_strict_records_expr(spec)}, NULL) AS regular"
        )
        .selectExpr("*", f"{needs_fallback} AS irregular")
        .selectExpr("*", "if(irregular, try_parse_json(body), NULL) AS document")
        .selectExpr(
            "*", f"if(irregular, {_fallback_records_expr(spec)}, regular) AS records"
        )
        .select(
            *_RESPONSE_COLUMNS,
            "records",
            *named_columns(n_records=n_records, outcome=outcome),
        )
    )


def _parse_with_sentinels_expr(
    data_type: str, sentinel_predicate: str, result_expr: str
) -> str:
    """Build SQL that evaluates ``result_expr`` if the body is one ``value`` of ``data_type``."""
    schema = f"documents array<{data_type}>, misfit string"
    first, value, last = (f"get(parsed.documents, {index})" for index in range(3))
    sentinels_match = " AND ".join(
        sentinel_predicate.replace("{}", item, 1) for item in (first, last)
    )
    guarded_expr = f"if(parsed.misfit IS NULL AND {sentinels_match}, {let('value', value, result_expr)}, NULL)"
    return let(
        "parsed",
        f"from_json({_WRAPPED_BODY_EXPR}, {literal(schema)}, {_STRICT_JSON_OPTIONS})",
        guarded_expr,
    )


def _strict_records_expr(spec: RecordArraySpec) -> str:
    """Build SQL that extracts the records, or null if there are none or on any schema mismatch."""
    results_type = f"struct<{spec.member}: array<{spec.element}>>"

    def build_parse_expr(field_ddl: str, results_expr: str) -> str:
        records = f"{results_expr}.{spec.member}"
        records_or_null = f"if({spec.count.format(records)} > 0, {records}, NULL)"
        return _parse_with_sentinels_expr(
            f"struct<{field_ddl}, mark: bigint>",
            "{}.mark = xxhash64(body)",
            records_or_null,
        )

    if not spec.enveloped:
        return build_parse_expr(f"Results: {results_type}", "value.Results")
    array_expr = build_parse_expr(
        f"BEAAPI: struct<Results: array<{results_type}>>",
        "get(value.BEAAPI.Results, 0)",
    )
    object_expr = build_parse_expr(
        f"BEAAPI: struct<Results: {results_type}>", "value.BEAAPI.Results"
    )
    parse_order = (
        f"if({_RESULTS_LOOK_LIKE_ARRAY}, array(true, false), array(false, true))"
    )
    try_parse = f"(found, is_listed) -> coalesce(found, if(is_listed, {array_expr}, {object_expr}))"
    return f"aggregate({parse_order}, cast(NULL AS array<{spec.element}>), {try_parse})"


def _fallback_records_expr(spec: RecordArraySpec) -> str:
    """Build SQL that extracts the records from any other well-formed body.

    A body with duplicate keys cannot be parsed as a VARIANT, so it is read as JSON text instead.
    """
    parents = ["BEAAPI.Results[0]", "BEAAPI.Results"] if spec.enveloped else ["Results"]
    paths = [f"'$.{parent}.{spec.member}'" for parent in parents]
    variant_exprs = ", ".join(
        f"try_variant_get(document, {p}, 'array<{spec.element}>')" for p in paths
    )
    array_json = (
        f"coalesce({', '.join(f'get_json_object(body, {path})' for path in paths)})"
    )
    from_json_expr = f"transform(from_json({array_json}, 'array<string>'), e -> from_json(e, '{spec.element}'))"
    return f"if(document IS NULL, {from_json_expr}, coalesce({variant_exprs}))"


def explode_response_records(responses: DataFrame, spec: RecordArraySpec) -> DataFrame:
    """Return one row per ``record`` with its 1-based ``record_no`` and the response's ``outcome``.

    A response without records yields one row with a null ``record_no``, so failed requests can be
    detected in the same pass that reads the data.
    """
    return (
        parse_responses(responses, spec)
        .selectExpr(
            *_RESPONSE_COLUMNS,
            "outcome",
            "posexplode_outer(records) AS (offset, record)",
        )
        .selectExpr(*_RESPONSE_COLUMNS, "outcome", "offset + 1 AS record_no", "record")
    )


def drop_empty_responses(exploded_df: DataFrame) -> DataFrame:
    """Drop the placeholder rows for responses without records."""
    return exploded_df.filter("record_no IS NOT NULL").drop("outcome")


def get_failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the ``response_id`` and ``reason`` of each request whose ``outcome`` needs a retry."""
    failed_df = parsed_df.filter(is_in("outcome", FAILED_OUTCOMES))
    return failed_df.selectExpr("response_id", "outcome AS reason").distinct()


def prefilter_by_codes(responses: DataFrame, *codes: str) -> DataFrame:
    """Keep responses that may contain any of the codes, using a substring search to avoid parsing.

    JSON can also encode a letter or digit as a Unicode escape, so bodies with one are kept too.
    """
    if not all(code.isascii() and code.isalnum() for code in codes):
        return responses
    predicates = [f"contains(body, '{code}')" for code in codes]
    return responses.filter(" OR ".join([*predicates, _HAS_ALPHANUMERIC_ESCAPE]))


def write_response_log(responses: DataFrame, folder: Folder) -> None:
    """Write responses as JSON Lines, each with its ID, fetch time and HTTP status."""
    create_overwrite_writer(responses, folder).json(
        folder.path, timestampFormat=_LOG_TIME_FORMAT
    )


def read_response_log(folder: Folder) -> DataFrame:
    """Read a JSON Lines response log. Malformed lines have a null status and count as failures."""
    return folder.spark.read.json(
        folder.path, schema=RESPONSES, recursiveFileLookup=True
    )


def read_response_documents(folder: Folder) -> DataFrame:
    """Read ``.json`` files that each contain the raw body of one successful response."""
    return read_files_with_ids(folder, "response_id", "*.json").selectExpr(
        "response_id", "fetched_at", "200 AS status", "string(content) AS body"
    )
