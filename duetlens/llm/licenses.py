"""Licence detection for every file in a directory tree, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duetlens.llm.license_templates import TEMPLATES
from duetlens.operators.joins import null_safe_join
from duetlens.operators.skipping import unique_column_name
from duetlens.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_](?:[a-z0-9]|[-.]\d)+)?(?:\.(?:txt|md|rst|lesser))?$"
_LICENSE_KEYWORD_PATTERN = r"licen[cs]e|copyright|rights\s+reserved"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\r?+\n?+)++"
_BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"
_SENTENCE_END_PATTERN = r"\n|\.\s+(?=\p{Lu})"
_WORD_PATTERN = r"\p{N}++(?:\.\p{N}++)*+|\p{L}+"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_path`` to each ``(path, text, ...)`` row and drop ``text``.

    Candidate passages are comment blocks, paragraphs or sentences anywhere in the text that mention a licence,
    copyright or reserved rights. For files named like ``LICENSE`` or ``COPYING``, the full text is also a candidate.
    Each passage is matched to the closest ``(license, text)`` template by TF-IDF cosine similarity over unigrams and
    bigrams, provided the score is at least ``min_similarity``. Each file takes the match that covers the most
    template text, so a full licence outranks a notice within it. Ties go to the licence name that sorts last.

    A file without a match inherits from the licence file in its nearest ancestor directory. A licence file that
    matches no template still applies to its directory, as ``NOASSERTION``. ``license_path`` is the file that the
    result came from.

    If no licence is found, all three columns are null. Null text is treated as empty, files with a null path inherit
    nothing, and repeated or leading slashes are ignored. Duplicate rows are preserved. Other columns pass through
    unless they share a name with an output column.
    """
    key_col, direct_col, inherited_col = (
        unique_column_name(files_df, name)
        for name in ("file_key", "own_license", "inherited_license")
    )
    matches_df = materialize(_match_file_licenses(files_df, templates, min_similarity))
    direct_df = matches_df.select(F.struct("file", "verdict").alias(direct_col))
    inherited_df = _resolve_inherited_licenses(files_df, matches_df).select(
        F.struct("directory", "verdict").alias(inherited_col)
    )
    resolved_license = F.coalesce(
        F.col(direct_col)["verdict"], F.col(inherited_col)["verdict"]
    )
    return (
        files_df.withColumn(key_col, _file_key())
        .drop("text")
        .join(direct_df, F.col(key_col) == F.col(direct_col)["file"], "left")
        .join(
            inherited_df,
            F.array_join(_parent_directories(), "/")
            == F.col(inherited_col)["directory"],
            "left",
        )
        .withColumns(
            {
                name: resolved_license[name]
                for name in ("license", "similarity", "license_path")
            }
        )
        .drop(key_col, direct_col, inherited_col)
    )


def _file_key() -> Column:
    return F.struct("path", F.xxhash64("text").alias("text_hash"))


def _parent_directories() -> Column:
    """Return the directory components of ``path`` as an array."""
    return F.regexp_extract_all("path", F.lit("([^/]++)/"), 1)


def _match_file_licenses(
    files_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``(file, verdict)`` for every licence file and every other matched file. Better matches sort higher."""
    text = F.coalesce("text", F.lit(""))
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    segments = F.concat(
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0),
        F.split(text, _BLANK_LINE_PATTERN),
        F.split(text, _SENTENCE_END_PATTERN),
    )
    full_text = F.when(is_license_file, F.array(text)).otherwise(F.array())
    candidates = F.array_distinct(
        F.concat(F.filter(segments, _has_license_keyword), full_text)
    )
    passages_df = files_df.filter(is_license_file | _has_license_keyword(text)).select(
        _file_key().alias("file"), F.explode_outer(candidates).alias("text")
    )
    passages_df = materialize(passages_df.withColumn("passage", F.unhex(F.md5("text"))))

    # Deduplicate passages before scoring, since most licence headers are identical.
    closest_df = _find_closest_templates(
        passages_df.select("passage", "text").dropDuplicates(["passage"]), templates
    )
    matched_df = null_safe_join(
        passages_df.drop("text"),
        closest_df.filter(F.col("similarity") >= min_similarity),
        ["passage"],
        "left",
    )
    license_match = F.struct(
        F.coalesce("covered", F.lit(0.0)).alias("covered"),
        F.coalesce("license", F.lit(UNRECOGNISED)).alias("license"),
        "similarity",
        F.col("file.path").alias("license_path"),
    )
    eligible_df = matched_df.filter(
        F.col("license").isNotNull() | F.col("file.path").rlike(_LICENSE_FILE_PATTERN)
    )
    return eligible_df.groupBy("file").agg(F.max(license_match).alias("verdict"))


def _has_license_keyword(text: Column) -> Column:
    return F.lower(text).rlike(_LICENSE_KEYWORD_PATTERN)


def _find_closest_templates(
    passages_df: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``(passage, similarity, license, covered)`` for the template most similar to each passage.

    A passage is compared only with templates that share a term with it. The broadcast data comes from the
    caller's template list, so its size is independent of the corpus.
    """
    template_terms_df = materialize(
        _count_terms(
            _create_template_df(passages_df.sparkSession, templates),
            "template",
            "license",
        )
    )
    doc_freq_df = template_terms_df.groupBy("term").agg(F.count("*").alias("templates"))

    def compute_normalized_tfidf(counts_df: DataFrame, id_col: str) -> DataFrame:
        idf = 1 + F.log((1 + len(templates)) / (1 + F.coalesce("templates", F.lit(0))))
        weight = (1 + F.log("count")) * idf
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))
        with_norm_df = counts_df.join(
            F.broadcast(doc_freq_df), "term", "left"
        ).withColumn("norm", norm)
        return with_norm_df.withColumn("weight", weight / F.col("norm"))

    postings_df = compute_normalized_tfidf(template_terms_df, "template").select(
        "term", "template", "license", "norm", F.col("weight").alias("template_weight")
    )
    vectors_df = compute_normalized_tfidf(
        _count_terms(passages_df, "passage"), "passage"
    ).select("passage", "term", "weight")
    similarities_df = (
        vectors_df.join(F.broadcast(postings_df), "term")
        .groupBy("passage", "template", "license", "norm")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias(
                "similarity"
            )
        )
    )
    coverage = F.round(F.col("similarity") * F.col("norm"), 6).alias("covered")
    best_match = F.max(F.struct("similarity", "license", coverage)).alias("best")
    return (
        similarities_df.groupBy("passage").agg(best_match).select("passage", "best.*")
    )


def _create_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    pairs = F.array(
        *(F.array(F.lit(name), F.lit(text)) for name, text in templates)
    ).cast("array<array<string>>")
    indexed_df = spark.range(1, numPartitions=1).select(
        F.posexplode(pairs).alias("template", "pair")
    )
    return indexed_df.select(
        "template", F.col("pair")[0].alias("license"), F.col("pair")[1].alias("text")
    )


def _count_terms(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each text."""
    words = F.col("words")
    tokenized_df = texts_df.select(
        *keys,
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    bigrams = F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )
    terms_df = tokenized_df.select(
        *keys, F.explode_outer(F.concat(words, bigrams)).alias("term")
    ).filter("term IS NOT NULL")
    return terms_df.groupBy(*keys, "term").count()


def _resolve_inherited_licenses(
    files_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return ``(directory, verdict)`` from the nearest licence file, if any, in each directory or its ancestors."""
    license_files_df = matches_df.select("file.path", "verdict").filter(
        F.col("path").rlike(_LICENSE_FILE_PATTERN)
    )
    directory_licenses_df = license_files_df.groupBy(
        F.array_join(_parent_directories(), "/").alias("ancestor")
    ).agg(F.max("verdict").alias("verdict"))
    directories_df = files_df.select(_parent_directories().alias("folders")).distinct()
    depths_df = directories_df.select(
        "folders",
        F.explode(F.sequence(F.lit(0), F.array_size("folders"))).alias("depth"),
    )
    ancestors_df = depths_df.withColumn(
        "ancestor", F.array_join(F.slice("folders", 1, F.col("depth")), "/")
    )
    nearest_df = (
        null_safe_join(ancestors_df, directory_licenses_df, ["ancestor"])
        .groupBy("folders")
        .agg(F.max_by("verdict", "depth"))
    )
    return nearest_df.toDF("folders", "verdict").select(
        F.array_join("folders", "/").alias("directory"), "verdict"
    )
