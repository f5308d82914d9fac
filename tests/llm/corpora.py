"""Small test corpora. All texts are synthetic, including the junk and toxic examples."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string",
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n",
    "one",
    "One  two\tTHREE",
    "one two three",
    "no\u00a0break and\u2028other\u0085spaces stay inside words",
    "ÄÖÜ äöü İstanbul ΟΔΟΣ e\u0301 \U0001f600\U0001f600 中文文本",
    "nul\x00inside and\x1cseparators",
    "#*$%&|<> it's <|endoftext|> 12345",
    "same\nsame\n\nsame\r\nsame",
)

TOXIC_WORDS = ("blockhead", "nincompoop", "dunderpate")

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *("doc", "key", "label", "node", "found", "part", "identity", "deleted", "cleared"),
    *("row_no", "given_0", "n_copies", "mass", "a.b", "with `tick"),
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du", "ß", "é")


def generate_words(draw: random.Random, count: int) -> list[str]:
    return [
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)
    ]


def prose(draw: random.Random, n_words: int, per_line: int = 12) -> str:
    words = generate_words(draw, n_words)
    return "\n".join(
        " ".join(words[n : n + per_line]) for n in range(0, n_words, per_line)
    )


def apply_random_edits(draw: random.Random, text: str, n_edits: int) -> str:
    parts = text.split(" ")
    for index in draw.sample(range(len(parts)), n_edits):
        parts[index] = f"edit{draw.randrange(10**6)}"
    return " ".join(parts)


def junk(draw: random.Random, n_words: int) -> str:
    return " ".join(
        word + draw.choice("#$%&") * 3 for word in generate_words(draw, n_words)
    )


def insulting(draw: random.Random, n_words: int) -> str:
    parts = prose(draw, n_words).split(" ")
    for toxic_word in draw.choices(TOXIC_WORDS, k=3):
        parts.insert(draw.randrange(len(parts)), toxic_word)
    return " ".join(parts)


def generate_labelled_texts(
    draw: random.Random, count: int
) -> list[tuple[str, int, int]]:
    """Generate texts with ``quality`` and ``toxic`` labels. Three in five are clean."""
    generators = [(junk, 0, 0), (insulting, 1, 1), *[(prose, 1, 0)] * 3]
    selected = (generators[n % len(generators)] for n in range(count))
    return [
        (generate(draw, draw.randint(60, 400)), *labels)
        for generate, *labels in selected
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extended_df = df.selectExpr(
        "*", *(f"'mine {n}'" for n in range(len(CONFLICTING_COLUMNS)))
    )
    return extended_df.toDF(*df.columns, *CONFLICTING_COLUMNS)


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert table.num_rows
    for n, name in enumerate(CONFLICTING_COLUMNS):
        assert set(table[name].to_pylist()) == {f"mine {n}"}


def write_tables(output_dir: Path, **rows_by_table: Iterable) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(5)
    labelled_texts = generate_labelled_texts(rng, 100)
    original = prose(rng, 300)
    passage = prose(rng, 90, per_line=90)
    texts = [
        *(text for text, _, _ in labelled_texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(original, original, original.upper(), apply_random_edits(rng, original, 2)),
        *(f"{prose(rng, 30)}\n{passage}\n\n{prose(rng, 30)}" for _ in range(4)),
        "é" * 700,
        prose(rng, 9000),
    ]
    infinity = float("inf")
    vectors = [[rng.choice((-0.51, 0, 0.25, 1)) for _ in range(4)] for _ in range(101)]
    vectors[20], vectors[40], vectors[60] = None, [0.5, None, 1, 1], [0, 0, 0, 0]
    vectors[7], vectors[8] = [infinity, 1, 1, 1], [infinity - infinity, 1, 1, 1]
    hosts = (
        "com",
        "EXAMPLE.com",
        "a.www.example.com",
        "myexample.com",
        "x.net",
        "net:80",
        "É.org",
    )
    paths = ("", "/", "/en", "/en/", "/EN/a", "/es/a?b", "/fr/#top", "?/en/", "//en/")
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "a://b://x.net/es/",
        "h://x.net\n/es/\n",
    ]
    urls += [f"https://{host}{path}" for host in hosts for path in paths]
    sources = (None, "web", "web", "books")
    return write_tables(
        output_dir,
        documents=[
            (n, text, None, sources[n % 4], None) for n, text in enumerate(texts)
        ],
        labels=[
            *((n, *labels) for n, (_, *labels) in enumerate(labelled_texts)),
            *((100, 1, 0), (104, None, None), (105, 1, None), (10**6, 0, 0)),
        ],
        embeddings=enumerate(vectors),
        pages=enumerate(urls),
    )
