"""Per-file licence detection for directory trees, using only DataFrame operations."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from flowledger.llm.corpus import text_or_empty
from flowledger.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from flowledger.llm.skew import salted_lookup
from flowledger.session import stage_to_parquet

UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/.]*(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
# Matches a block comment, consecutive line comments, or otherwise a single line.
_COMMENT_OR_LINE = r"(?md)^[ \t]*+(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z))|(?:^[ \t]*+(?:#|//|--|;|%).*+\n?)++|.++"
_DOCSTRING = r"(?s)(\"{3}|'{3})(.*?)\1"
_BLANK_LINES = r"\n[ \t\r\n]*\n"
_WORD = r"\p{N}++(?:\.\p{N}++)++|[\p{L}\p{N}]++"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the licence and its origin for each (`doc_id`, `repo`, `path`, `text`) row.

    Candidate passages are the comments, docstrings, other lines and paragraphs anywhere in a file, plus each run
    of consecutive licence-like paragraphs. For a licence file, such as `LICENSE` or `COPYING.txt`, they are the
    full text, the paragraphs and those runs. Each passage is matched to the closest of the (licence, text)
    `templates` by TF-IDF cosine similarity over unigrams and bigrams; matches below `min_similarity` are dropped.
    Each file gets its best match: licence grants outrank "all rights reserved" notices, and ties are broken by
    licence name. A file with no grant of its own inherits from the nearest enclosing directory with licence files.
    An unmatched licence file is reported as `NOASSERTION` and still overrides those higher in the tree.

    Returns one row per input row, including duplicates: `doc_id`, `repo`, `path`, `licence`, `similarity`, `origin`
    (`header`, `licence_file` or `inherited`) and the source `licence_path`. The last four are null if nothing is
    found. Null text is treated as empty. Files with a null repo or path take no part in inheritance.
    """
    is_licence_file = coalesce(col("path").rlike(_LICENCE_FILE), lit(False))
    prefilter = _build_prefilter(
        _build_inverted_index(files.sparkSession, templates),
        len(templates),
        min_similarity,
    )
    file_passages = stage_to_parquet(
        files.select(
            "doc_id",
            col("repo").cast("string"),
            col("path").cast("string"),
            monotonically_increasing_id().alias("row_id"),
            _directory(col("path")).alias("directory"),
            is_licence_file.alias("is_licence_file"),
            _extract_passages(text_or_empty(), is_licence_file, prefilter).alias(
                "passages"
            ),
        )
    )
    unrecognised_finding = _build_finding(lit(2), lit(0.0), lit(UNRECOGNISED))
    file_findings = stage_to_parquet(
        file_passages.drop("passages")
        .join(
            _detect_file_licences(file_passages, templates, min_similarity),
            "row_id",
            "left",
        )
        .withColumn(
            "own", coalesce("own", when(col("is_licence_file"), unrecognised_finding))
        )
    )
    with_inherited = salted_lookup(
        file_findings,
        _resolve_inherited_licences(file_findings),
        ["repo", "directory"],
        col("row_id"),
    )
    use_own_finding = expr(
        "is_licence_file OR own.weakness <= coalesce(inherited.weakness, own.weakness)"
    )
    finding = when(use_own_finding, col("own")).otherwise(col("inherited"))
    origin = when(col("is_licence_file"), "licence_file").when(
        use_own_finding, "header"
    )
    return with_inherited.select(
        "doc_id",
        "repo",
        "path",
        finding["licence"].alias("licence"),
        F.round(1 - finding["distance"], 6).alias("similarity"),
        origin.when(finding.isNotNull(), "inherited").alias("origin"),
        finding["path"].alias("licence_path"),
    )


def find_closest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the closest template's `licence` and `similarity` for each (`key`, `passage`) with any term overlap.

    Term weights are (1 + ln tf) * ln((1 + n_templates) / (1 + templates containing the term) + 1), so
    out-of-vocabulary terms have the highest IDF and lower the similarity. The fixed template list bounds
    the broadcast size, and passage terms stay partitioned by key.
    """
    postings = broadcast(
        stage_to_parquet(_build_inverted_index(passages.sparkSession, templates))
    )
    terms = (
        _compute_term_weights(passages)
        .join(postings, "term", "left")
        .withColumn("weight", _tf_idf(len(templates)))
    )
    weight_pairs = terms.select(
        "key", _l2_normalised_weight().alias("own_unit"), "entries"
    ).select("key", "own_unit", inline("entries"))
    cosine_similarity = F.round(F.sum(col("own_unit") * col("unit")), 6)
    similarities = weight_pairs.groupBy("key", "template").agg(
        cosine_similarity.alias("similarity")
    )
    best_match = F.min(
        struct(-col("similarity"), "template.licence", "similarity")
    ).alias("best")
    return (
        similarities.groupBy("key")
        .agg(best_match)
        .select("key", "best.licence", "best.similarity")
    )


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each `term` with its document frequency (`templates`) and normalised weight per template (`entries`)."""
    template_array = from_json(
        lit(json.dumps([list(template) for template in templates])),
        "array<array<string>>",
    )
    template_rows = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("key", "template")
    )
    term_weights = _compute_term_weights(
        template_rows.selectExpr(
            "struct(key, template[0] AS licence) AS key", "template[1] AS passage"
        )
    )
    doc_frequencies = term_weights.groupBy("term").agg(F.count("*").alias("templates"))
    vectors = term_weights.join(doc_frequencies, "term").withColumn(
        "weight", _tf_idf(len(templates))
    )
    entry = struct(col("key").alias("template"), _l2_normalised_weight().alias("unit"))
    entries = vectors.select("term", "templates", entry.alias("entry"))
    return entries.groupBy("term", "templates").agg(
        collect_list("entry").alias("entries")
    )


def _tf_idf(n_templates: int) -> Column:
    return col("weight") * log1p(
        (1 + n_templates) / (1 + coalesce("templates", lit(0)))
    )


def _l2_normalised_weight() -> Column:
    return col("weight") / sqrt(
        F.sum(col("weight") ** 2).over(Window.partitionBy("key"))
    )


def _build_prefilter(
    postings: DataFrame, n_templates: int, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a shuffle-free predicate that accepts every passage whose cosine similarity could reach `min_similarity`.

    Only terms in the template vocabulary add to the dot product, so by Cauchy-Schwarz the similarity is at most the
    passage's in-vocabulary norm divided by its full norm. Counting other terms just once can only loosen this bound.
    """
    # Map lookups are linear scans, so put the short, common terms first.
    doc_frequencies = sorted(
        postings.select("term", "templates").collect(),
        key=lambda row: (len(row.term), row.term),
    )
    idf = {
        term: math.log1p((1 + n_templates) / (1 + count))
        for term, count in doc_frequencies
    }
    idf_map = from_json(lit(json.dumps(idf)), "map<string, double>")
    vocabulary = [lit(term) for term in idf]
    # Allow for similarities being rounded to six decimal places before comparison.
    min_similarity_sq = max(min_similarity - 1e-6, 0) ** 2

    def can_meet_threshold(terms: Column, known_terms: Column) -> Column:
        def add_squared_weight(acc: Column, term: Column) -> Column:
            count = size(known_terms) - size(array_remove(known_terms, term))
            return acc + ((1 + log(count)) * idf_map[term]) ** 2

        known_norm_sq = aggregate(
            array_distinct(known_terms), lit(0.0), add_squared_weight
        )
        unknown_norm_sq = (
            size(array_except(terms, known_terms)) * math.log1p(1 + n_templates) ** 2
        )
        return (size(known_terms) > 0) & (
            (1 - min_similarity_sq) * known_norm_sq
            >= min_similarity_sq * unknown_norm_sq
        )

    def is_candidate(terms: Column) -> Column:
        return _evaluate_predicate(
            F.filter(terms, lambda term: term.isin(vocabulary)),
            lambda known_terms: can_meet_threshold(terms, known_terms),
        )

    return lambda passage: _evaluate_predicate(
        _words(passage),
        lambda words: _evaluate_predicate(_extract_terms(words), is_candidate),
    )


def _evaluate_predicate(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `predicate(value)`, evaluating `value` only once even if the predicate references it repeatedly."""
    return exists(array(value), predicate)


def _directory(path: Column) -> Column:
    """Return the directory part of a path with a trailing slash, or an empty string for a top-level file."""
    return regexp_replace(regexp_extract(path, r"(?s)^(.*/)", 1), r"(?<![^/])\.?/", "")


def _extract_passages(
    text: Column, is_licence_file: Column, prefilter: Callable[[Column], Column]
) -> Column:
    def append_paragraph_runs(paragraphs: Column) -> Column:
        # A filtered-out paragraph becomes a blank line, which ends the run of consecutive paragraphs.
        runs = split(array_join(paragraphs, "\n", ""), _BLANK_LINES)
        return concat(
            array_compact(paragraphs),
            transform(runs, lambda run: btrim(run, lit("\n"))),
        )

    headers = concat(
        regexp_extract_all(text, lit(_COMMENT_OR_LINE), 0),
        regexp_extract_all(text, lit(_DOCSTRING), 2),
    )
    passages = F.filter(
        when(is_licence_file, array(text)).otherwise(array_distinct(headers)), prefilter
    )
    paragraphs = transform(
        split(text, _BLANK_LINES),
        lambda paragraph: when(prefilter(paragraph), paragraph),
    )
    return array_remove(
        array_union(
            passages, flatten(transform(array(paragraphs), append_paragraph_runs))
        ),
        "",
    )


def _words(passage: Column) -> Column:
    return regexp_extract_all(
        replace(lower(passage), lit("licenc"), lit("licens")), lit(_WORD), 0
    )


def _extract_terms(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _compute_term_weights(passages: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency of each unigram and bigram `term` per `key`."""
    words = passages.select("key", _words(col("passage")).alias("words"))
    terms = words.select("key", explode(_extract_terms(col("words"))).alias("term"))
    return terms.groupBy("key", "term").agg((1 + log(F.count("*"))).alias("weight"))


def _build_finding(rank: Column, similarity: Column, licence: Column) -> Column:
    """Build a licence finding struct for the file at `path`. Fields are ordered so that the best one sorts first."""
    return struct(
        rank.alias("weakness"),
        (1 - similarity).alias("distance"),
        licence.alias("licence"),
        "path",
    )


def _detect_file_licences(
    file_passages: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
) -> DataFrame:
    """Return the best finding per `row_id`. Passages are deduplicated across files so that each is scored once."""
    passages = file_passages.select(
        "row_id", "path", explode("passages").alias("passage")
    )
    keyed_passages = passages.withColumn("key", md5("passage"))
    distinct_passages = (
        keyed_passages.select("key", "passage").distinct().repartition("key")
    )
    matches = find_closest_templates(distinct_passages, templates).filter(
        col("similarity") >= min_similarity
    )
    file_matches = salted_lookup(
        keyed_passages.drop("passage"), matches, ["key"], col("row_id"), "inner"
    )
    finding = _build_finding(
        (col("licence") == ALL_RIGHTS_RESERVED).cast("int"),
        col("similarity"),
        col("licence"),
    )
    return file_matches.groupBy("row_id").agg(F.min(finding).alias("own"))


def _resolve_inherited_licences(file_findings: DataFrame) -> DataFrame:
    """Return the nearest licensed directory's finding per (`repo`, `directory`). Joins directories, not files."""
    licence_files_by_dir = file_findings.filter("is_licence_file").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    directory_findings = licence_files_by_dir.agg(F.min("own").alias("finding"))
    directories = file_findings.select("repo", "directory").distinct()
    ancestors = directories.selectExpr(
        "*", "explode(sequence(0, regexp_count(directory, '/'))) AS depth"
    ).withColumn(
        "ancestor",
        expr("if(depth = 0, '', concat(substring_index(directory, '/', depth), '/'))"),
    )
    ancestor_findings = salted_lookup(
        stage_to_parquet(ancestors),
        directory_findings,
        ["repo", "ancestor"],
        col("directory"),
        "inner",
    )
    return ancestor_findings.groupBy("repo", "directory").agg(
        max_by("finding", "depth").alias("inherited")
    )
