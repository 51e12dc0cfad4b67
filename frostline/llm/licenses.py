"""Detect licence notices with a positional index of rare words, using only Spark SQL functions.

Each template is indexed by the words in its key phrases with the highest inverse document
frequency in the corpus. When a document contains an indexed word, its posting gives a candidate
start position for the template. Candidates supported by all of the template's postings are then
verified: every key phrase word must match at its offset, along with enough of the other words.

Only required words are indexed, so document frequencies affect performance but never the result.
"""

import json
import re
import string
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    forall,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from frostline.llm.corpus import DOC_KEY, doc_key_columns, load, join_doc_results
from frostline.llm.license_templates import BASE_PHRASES, NOTICES
from frostline.llm.scratch import store
from frostline.llm.words import ALPHANUMERIC

# ASCII alphanumerics and all non-ASCII characters. Explicit ranges are much slower in Java regexes.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
# Limits the size of the index, which is broadcast.
_MAX_INDEX_BYTES = 16 * 2**20

_POSTINGS_SCHEMA = "word string, template int, offset int, size int"
_TEMPLATES_SCHEMA = (
    "template int, postings int, label string, is_base boolean, "
    "expected array<string>, key_offsets array<int>"
)
_MATCHES_TYPE = (
    "array<struct<start: long, label: string, is_base: boolean, score: double>>"
)


class Template(NamedTuple):
    """A tokenised notice. The ``expected`` words at ``key_offsets`` are required for a match."""

    label: str
    is_base: bool
    expected: list[str]
    key_offsets: list[int]


class LicenseIndex(NamedTuple):
    """Licence templates and the offsets of each template's indexed words."""

    templates: list[Template]
    rare_offsets: list[list[int]]


def build_license_index(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] = NOTICES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    rare_words: int = 2,
) -> LicenseIndex:
    """Index each template by its ``rare_words`` keywords with the lowest document frequency.

    A notice is a (label, text) pair with key phrases in square brackets; a base phrase is a single
    key phrase. The index is valid for any corpus, so it can be built once and reused.
    """
    templates = [
        _parse_template(label, True, f"[{phrase}]")
        for label, phrase in base_phrases.items()
    ]
    templates += [_parse_template(label, False, text) for label, text in notices]
    keywords = sorted(
        {t.expected[offset] for t in templates for offset in t.key_offsets}
    )
    doc_keywords = explode(
        array_intersect(_extract_words(), _array_literal(keywords, "string"))
    )
    doc_frequencies = dict(
        docs.select(doc_keywords.alias("word")).groupBy("word").count().collect()
    )

    def select_rare_offsets(template: Template) -> list[int]:
        frequencies = {
            i: doc_frequencies.get(template.expected[i], 0)
            for i in template.key_offsets
        }
        return sorted(frequencies, key=frequencies.get)[: max(1, rare_words)]

    return LicenseIndex(templates, list(map(select_rare_offsets, templates)))


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, min_score: float = 0.6
) -> DataFrame:
    """Add each document's word count (``n_words``) and licence ``matches``, sorted by position.

    Each match has the template's ``start`` word offset, ``label``, ``is_base`` flag and ``score``.
    The score is the fraction of template words that match, and is at least ``min_score``. Words
    are runs of letters, digits and non-ASCII characters, with only A-Z lowercased. A notice's
    optional words may be truncated at either end of the text, so ``start`` can be negative.

    Null and empty texts have no words or matches. Overlapping matches are all reported. All rows
    are preserved regardless of id, and existing columns with the same names are overwritten.
    """
    match = struct(
        col("start").cast("long").alias("start"), "label", "is_base", "score"
    )
    verified = _verify_candidates(_find_candidates(docs, index), index).filter(
        col("score") >= min_score
    )
    doc_matches = verified.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(match)).alias("matches")
    )
    stored_matches = store(doc_matches, "license-matches").rows
    with_word_counts = docs.withColumn(
        "n_words", regexp_count(_text_or_empty(), lit(_WORD)).cast("long")
    )
    empty_matches = array().cast(_MATCHES_TYPE)
    return join_doc_results(
        with_word_counts,
        stored_matches,
        lambda row: struct(coalesce(row["matches"], empty_matches).alias("matches")),
    )


def _find_candidates(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return each candidate template ``start`` with its matched posting count and ``found`` words."""
    postings = [
        {
            "word": t.expected[offset],
            "template": template_id,
            "offset": offset,
            "size": len(t.expected),
        }
        for template_id, t in enumerate(index.templates)
        for offset in index.rare_offsets[template_id]
    ]
    indexed_words = sorted({posting["word"] for posting in postings})
    positions = transform(
        "words", lambda word, pos: when(word.isin(indexed_words), pos)
    )
    doc_words = docs.select(*doc_key_columns(), _extract_words().alias("words"))
    doc_words = doc_words.withColumn("places", array_compact(positions))
    hits = doc_words.withColumn("place", explode_outer("places"))
    postings_df = _literal_dataframe(docs.sparkSession, postings, _POSTINGS_SCHEMA)
    # The outer explode and null-safe join avoid inferred filters that would re-tokenise each text.
    joined = hits.join(postings_df, get("words", "place").eqNullSafe(col("word")))
    start = col("place") - col("offset")
    pad_length = greatest(-start, lit(0))
    span = F.slice("words", start + pad_length + 1, col("size") - pad_length)
    padded_span = concat(array_repeat(lit(""), pad_length), span).alias("found")
    grouped = joined.groupBy(*DOC_KEY, "template", start.alias("start"), padded_span)
    return grouped.agg(size(collect_set("offset")).alias("postings"))


def _verify_candidates(candidates: DataFrame, index: LicenseIndex) -> DataFrame:
    templates = [
        {"template": template_id, "postings": len(offsets), **template._asdict()}
        for template_id, (template, offsets) in enumerate(zip(*index))
    ]
    templates_df = _literal_dataframe(
        candidates.sparkSession, templates, _TEMPLATES_SCHEMA
    )

    def matches_at(offset: Column) -> Column:
        return get("found", offset).eqNullSafe(get("expected", offset))

    matched_words = F.filter("expected", lambda _, offset: matches_at(offset))
    with_all_postings = candidates.join(templates_df, ["template", "postings"])
    verified = with_all_postings.filter(forall("key_offsets", matches_at))
    return verified.withColumn("score", size(matched_words) / size("expected"))


def _parse_template(label: str, is_base: bool, text: str) -> Template:
    expected, key_offsets = [], []
    for i, segment in enumerate(re.split(r"[\[\]]", text)):
        words = [
            word.decode() for word in segment.encode().translate(ALPHANUMERIC).split()
        ]
        if i % 2:
            key_offsets += range(len(expected), len(expected) + len(words))
        expected += words
    if not key_offsets:
        raise ValueError(f"a template for {label} has no key phrase")
    return Template(label, is_base, expected, key_offsets)


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _extract_words() -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    text = _text_or_empty()
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _array_literal(items: list, element_type: str) -> Column:
    items_json = json.dumps(items)
    if len(items_json) > _MAX_INDEX_BYTES:
        raise ValueError("too many templates for one index; scan with several in turn")
    return from_json(lit(items_json), f"array<{element_type}>")


def _literal_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed the rows in the query plan as a literal to avoid starting a Python worker."""
    one_row = spark.range(1, numPartitions=1)
    return broadcast(one_row.select(inline(_array_literal(rows, f"struct<{schema}>"))))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the licences each document mentions and the positions of its base phrases."""
    docs = load(spark, data_dir)
    scanned = scan_licenses(docs, build_license_index(docs))

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["is_base"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
