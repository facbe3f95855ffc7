"""Small synthetic corpora for tests. The edge-case texts are deliberately malformed."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    " three  padded\twords\n",
    "no break em　wide  \u0085 \x1c\x1f spaces   ",
    "It's 3.14, isn't it?  They've\n\n\n gone!!  ",
    "İstanbul ÉCOLE straße 漢字かな 🙂🙂 é \x00nul <|endoftext|> �",
    "same line\nsame line\n \n \nsame line \n#$% <a> b | c && d*",
    "a b c a b c a b x a b c",
]

# Column names that operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = (
    "row row_id identity place text_hash digest length kept keep_id count fingerprint component_id label draw score "
    "ids words piece start offset sequence_id host copies outline key directory licence _salt _hot _pieces"
).split()

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ra re ri ro".split()
)


def vocabulary(seed: int, size: int = 400) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


def generate_prose(seed: int, n_words: int = 120, language: int = 0) -> str:
    """Generate text with one sentence per line and Zipf-like word frequencies."""
    rng, words = Random(seed), vocabulary(language)
    sampled_words = rng.choices(
        words, [1 / rank for rank in range(3, len(words) + 3)], k=n_words
    )
    return "\n".join(
        " ".join(sampled_words[i : i + 12]).capitalize() + "."
        for i in range(0, n_words, 12)
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = generate_prose(seed).split()
    corrupted_texts = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[1:2] * 90),
    )
    return corrupted_texts[seed % 4]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given columns plus all `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def labels(spark: SparkSession, label_column: str, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), **{label_column: pa.int32()})


def make_edge_case_documents() -> list[tuple]:
    """Return rows for the edge-case texts and a very long text, plus null ids, a duplicate id and a duplicate row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 60_000)]))
    return [*rows, (None, "without an id"), (None, None), (3, "shares its id"), rows[4]]
