"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Candidate pairs come from SimHash fingerprints split into blocks, as in Manku, Jain and Das Sarma, "Detecting
Near-Duplicates for Web Crawling" (WWW 2007). A few changed words can flip more bits than block matching tolerates,
so lines are also bucketed by shared substrings, and short lines by deletion keys. Lines are shuffled as 64-bit
hashes. Only duplicate and candidate lines are shuffled as text, and documents once, to join with the lines to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.llm.frames import (
    all_block_ids,
    assign_block,
    split_by_duplicate_ids,
    get_unresolved_buckets,
)
from duetlens.operators.components import components_by_joins
from duetlens.operators.joins import null_safe_join
from duetlens.operators.partitions import spread
from duetlens.operators.skipping import prefilter, unique_column_name
from duetlens.sources.scratch import materialize, short_lived_shuffles, staged

# Matches a word separator from its first non-space character. Listing a-z explicitly avoids most Unicode lookups.
_PUNCTUATION = r"[[^a-z ]&&[^\p{L}\p{M}\p{N}]][^\p{L}\p{M}\p{N}]*"
_PLACE = ("doc_id", "text_hash", "line_no")
_TILE = ("bucket", "tile_row", "tile_column")
_IS_OPEN_PAIR = "component != other_component AND (node < other OR NOT other_outsider)"

# Substring key length, about four words: long enough that unrelated lines rarely share one.
_PASSAGE_BYTES = 24
# In a line with up to this many words, changing two words can alter every substring key.
_SHORT_LINE = 14
# Characters per unit of tile load. Weighting lines by length bounds the amount of text in a tile.
_PLACE_CHARACTERS = 2000
# Comparing two lines longer than this can take seconds. A bucket gets one tile row per long line, up to the cap below.
_LONG_LINE = 4000
_ROWS_FOR_LONG_LINES = 4
# Segment lengths tried by the edit distance lower bound. Any values are correct; finer steps prune more pairs.
_PIECE_LENGTHS = (3, 4, 5, 6, 8, 12, 16, 24, 32, 40, 48, 64, 96, 128, 192, 256, 512)
# The upper bound splits lines at matches of this length. Neither this nor the segment cap below affects the edges.
_CUT_CHARACTERS = 16
_LONGEST_STRETCH = 160
# Matches all but the last byte of a UTF-8 character, decoded as Latin-1.
_LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    blocks: int = 6,
    matching_blocks: int = 3,
    *,
    output: str = "removed_lines",
    tile_lines: int = 1000,
    passages: int = 32,
) -> DataFrame:
    """Remove duplicate lines from the documents and list their zero-based line numbers in column ``output``.

    Each line is normalized to its lowercased runs of letters and digits, joined by spaces. Two lines match if their
    normalized texts are equal, or if they are a candidate pair and ``1 - edit_distance / max_length`` of those texts
    is at least ``min_similarity``. Two normalized lines are a candidate pair if any of the following holds:

    - Their fingerprints match in ``matching_blocks`` of ``blocks`` blocks. By the pigeonhole principle, this is
      guaranteed if their Hamming distance is at most ``blocks - matching_blocks``.
    - Both sample the same 24-byte substring at offsets that can be aligned within the edit limit, which holds for
      any unedited substring. Each line samples about ``passages`` substrings by hash, so a pair with a fraction ``s``
      of its substrings intact is missed with probability at most about ``exp(-s * passages)``.
    - They have at most 14 words and are equal after deleting up to two words, and at most half the text, from each.
    - They have at most 14 characters, meet the similarity threshold, and are at most two edits apart.

    Lines with a typo every few words may meet none of these conditions, in which case both are kept.

    Whether two lines match depends only on those lines, regardless of how many others share their key. The trade-off
    is quadratic time for unrelated lines that share a boilerplate phrase, although their pairs are never stored.

    Only the first occurrence in each connected component is kept, ordered by ``doc_id`` and line number. The defaults
    give 32-bit keys; beyond a few billion distinct lines, 5 of 8 blocks give 40-bit keys with the same guarantee.
    Large buckets are compared in tiles of about ``tile_lines`` lines per side, which only affects task size.

    Lines are split on line feeds. Lines without letters or digits are always kept, null text stays null, and a text
    with all its lines removed becomes empty. Null ids sort first. Rows with the same id are ordered by text hash,
    and rows with the same id and text are treated as one document and get the same result. All other columns are
    preserved, except that an existing ``output`` column is overwritten.
    """
    if not 0 < matching_blocks <= blocks <= 64:
        raise ValueError("need 0 < matching_blocks <= blocks <= 64")
    if passages < 1:
        raise ValueError("need at least one passage")
    with short_lived_shuffles(docs.sparkSession), staged(
        _with_normalized_text(_lines(_deduplicate_docs(docs)))
    ) as all_lines:
        lines = all_lines.filter("length > 0")
        duplicate_nodes = materialize(
            lines.groupBy("node").count().filter("count > 1").select("node")
        )
        distinct_lines = _get_distinct_normalized_lines(lines, duplicate_nodes)

        fingerprints = materialize(
            compute_simhashes(
                distinct_lines.withColumn("words", F.split("wording", " ")),
                ["node", "length"],
            )
        )
        deletion_keys = _build_deletion_keys(distinct_lines, min_similarity)
        shared_keys = _filter_shared_buckets(
            _build_substring_keys(distinct_lines, passages).unionByName(
                deletion_keys, allowMissingColumns=True
            )
        )
        bucket_keys = shared_keys.unionByName(
            _build_simhash_buckets(fingerprints, blocks, matching_blocks),
            allowMissingColumns=True,
        )
        with staged(_aggregate_bucket_members(bucket_keys)) as members:
            components = _find_components(
                members,
                distinct_lines.select("node", "wording"),
                min_similarity,
                tile_lines,
            )
        duplicate_positions = materialize(
            _find_duplicate_positions(lines, duplicate_nodes, components)
        )
    return _remove_lines(docs, duplicate_positions, output)


def compute_simhashes(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each line's unique ``keys`` and SimHash ``fingerprint``, which is 0 if it has no ``words``.

    Each distinct word counts once; otherwise stop words would make all long lines in a language look similar.
    Sums over exploded words benefit from code generation and use 16-bit counters. Lines that would overflow them
    fall back to a higher-order array function, which gives the same result but is several times slower per word.
    """
    words = F.col("words")
    fits_counter = F.size(words) < 1 << 15

    def sum_over_rows(extract_bits: Callable[[Column], Column]) -> Column:
        return F.sum(extract_bits(F.col("word_hash")))

    def sum_over_array(extract_bits: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            words,
            F.lit(0).cast("long"),
            lambda acc, word: acc + extract_bits(F.xxhash64(word)),
        )

    return (
        lines.withColumn("words", F.array_distinct(words))
        .withColumn(
            "from_array",
            F.when(~fits_counter, _bitwise_majority(sum_over_array, F.size(words), 32)),
        )
        .withColumn(
            "word", F.explode(F.when(fits_counter, words).otherwise(F.lit([""])))
        )
        .withColumn("word_hash", F.xxhash64("word"))
        .groupBy(*keys)
        .agg(
            F.coalesce(
                F.max("from_array"), _bitwise_majority(sum_over_rows, F.count("*"), 16)
            ).alias("fingerprint")
        )
    )


def _bitwise_majority(
    sum_fn: Callable[[Callable[[Column], Column]], Column], n_hashes: Column, width: int
) -> Column:
    """Compute the bitwise majority of hashes using ``64 / width`` counters of ``width`` bits packed into one long.

    Each counter is biased so that its second-highest bit is set exactly when more than half the hashes have the bit.
    """
    low_bit_mask = sum(1 << bit for bit in range(0, 64, width))
    majority_bit = width - 2
    bias = ((1 << majority_bit) - 1 - F.shiftright(n_hashes, 1)).cast(
        "long"
    ) * low_bit_mask

    def compute_majority_bits(shift: int) -> Column:
        counters = bias + sum_fn(
            lambda word_hash: F.shiftright(word_hash, shift).bitwiseAND(low_bit_mask)
        )
        return F.shiftleft(
            F.shiftright(counters, majority_bit).bitwiseAND(low_bit_mask), shift
        )

    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(compute_majority_bits, range(width))
    )


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    """Return distinct ``(doc_id, text)`` rows, shuffling only those whose id may be duplicated."""
    possible_duplicates, unique_docs = split_by_duplicate_ids(
        docs.select("doc_id", "text")
    )
    return possible_duplicates.distinct().union(unique_docs)


def _lines(docs: DataFrame) -> DataFrame:
    hashed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    ).filter(F.col("text").isNotNull())
    return hashed_docs.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )


def _with_normalized_text(lines: DataFrame) -> DataFrame:
    """Return each line's position and normalized text (``wording``), with its hash (``node``) and ``length``."""
    cleaned = lines.withColumn(
        "line", F.regexp_replace(F.lower("line"), _PUNCTUATION, " ")
    )
    line = F.col("line")
    normalized_text = F.trim(
        F.when(line.contains("  "), F.regexp_replace(line, "  +", " ")).otherwise(line)
    )
    normalized_lines = cleaned.select(*_PLACE, normalized_text.alias("wording"))
    return normalized_lines.withColumns(
        {"node": F.xxhash64("wording"), "length": F.length("wording")}
    )


def _get_distinct_normalized_lines(
    lines: DataFrame, duplicate_nodes: DataFrame
) -> DataFrame:
    """Return distinct ``(node, length, wording)`` rows, shuffling only those that may be in ``duplicate_nodes``."""
    normalized_lines = lines.select("node", "length", "wording")
    return materialize(prefilter(normalized_lines, duplicate_nodes).distinct()).union(
        prefilter(normalized_lines, duplicate_nodes, "left_anti")
    )


def _build_simhash_buckets(
    fingerprints: DataFrame, blocks: int, matching_blocks: int
) -> DataFrame:
    """Return ``(bucket, node, length, count)`` for each block combination on which ``count`` >= 2 lines match.

    Nearly all buckets are singletons. To find the rest, each fingerprint is shuffled once per combination prefix and
    expanded into the full combinations only after the shuffle: 4 rows instead of 20 by default.
    """

    def build_key(block_ids: tuple[int, ...]) -> Column:
        bits = sum(1 << bit for bit in range(64) if bit % blocks in block_ids)
        mask = F.lit(bits - (bits >> 63 << 64))
        return F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))

    block_combos = list(combinations(range(blocks), matching_blocks))
    by_prefix = {
        prefix: list(combos)
        for prefix, combos in groupby(
            block_combos, lambda combo: combo[: max(1, matching_blocks - 2)]
        )
    }
    prefix_keys = F.posexplode(F.array(*map(build_key, by_prefix))).alias(
        "start_no", "start"
    )
    buckets = (
        F.when(F.col("start_no") == i, F.array(*map(build_key, combos)))
        for i, combos in enumerate(by_prefix.values())
    )
    shared_buckets = materialize(
        spread(
            fingerprints.groupBy("fingerprint").count().select("*", prefix_keys),
            "start",
        )
        .withColumn("bucket", F.explode(F.coalesce(*buckets)))
        .groupBy("start", "bucket")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .select("bucket", "count")
    )
    bucket_keys = fingerprints.select(
        F.explode(F.array(*map(build_key, block_combos))).alias("bucket"),
        "node",
        "length",
    )
    return prefilter(bucket_keys, shared_buckets.select("bucket")).join(
        shared_buckets, "bucket"
    )


def _build_substring_keys(lines: DataFrame, n_substrings: int) -> DataFrame:
    """Return ``(bucket, node, length, offset)`` for about ``n_substrings`` lowest-hash substrings of each line.

    Substrings may start at any byte, so matching works for shifted text and for scripts without spaces.
    ``offset`` is measured in characters, like edit distance.
    """
    encoded = lines.withColumn("bytes", F.col("wording").cast("binary"))
    eligible = encoded.withColumn(
        "starts", F.length("bytes") - _PASSAGE_BYTES + 1
    ).filter("starts > 0")
    return (
        eligible.withColumn("start", F.explode(F.sequence(F.lit(1), "starts")))
        .withColumn(
            "bucket",
            F.xxhash64(F.substring("bytes", F.col("start"), F.lit(_PASSAGE_BYTES))),
        )
        .filter(
            F.shiftrightunsigned("bucket", 32) * F.col("starts") < n_substrings << 32
        )
        .withColumn(
            "offset",
            F.length(F.substring("bytes", F.lit(1), F.col("start") - 1).cast("string")),
        )
        .select("bucket", "node", "length", "offset")
    )


def _build_deletion_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(bucket, node, length)`` for each variant of a short line with up to two words or characters deleted."""
    remaining = F.col("left")
    n_tokens = F.col("parts")
    pos = F.col("at")

    def build_keys(
        variants: DataFrame, without_token: Column, min_length_ratio: float
    ) -> DataFrame:
        variants = variants.withColumn("at", F.lit(1))
        for _ in range(2):
            # The position past the last token deletes nothing.
            variants = variants.withColumn(
                "at", F.explode(F.sequence(pos, n_tokens + 1))
            )
            variants = variants.withColumns(
                {"left": without_token, "parts": F.greatest(n_tokens, pos) - 1}
            )
        eligible = variants.filter(
            F.length(remaining) >= F.col("length") * min_length_ratio - 1e-9
        )
        return eligible.select(F.xxhash64(remaining).alias("bucket"), "node", "length")

    originals = lines.withColumnRenamed("wording", "left")
    short_by_words = originals.filter(
        F.substring_index(remaining, " ", _SHORT_LINE) == remaining
    )
    short_by_words = short_by_words.withColumn("parts", F.size(F.split(remaining, " ")))
    prefix_and_suffix = (
        F.call_function("substring_index", remaining, F.lit(" "), n)
        for n in (pos - 1, F.least(pos, n_tokens) - n_tokens)
    )
    short_by_chars = originals.withColumn("parts", F.col("length")).filter(
        n_tokens <= _SHORT_LINE
    )
    word_keys = build_keys(
        short_by_words, F.trim(F.concat_ws(" ", *prefix_and_suffix)), 0.5
    )
    return word_keys.union(
        build_keys(
            short_by_chars, F.overlay(remaining, F.lit(""), pos, 1), min_similarity
        )
    )


def _filter_shared_buckets(bucket_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` is repeated and add its ``count``. For nearly all others, only the key is shuffled."""
    shared_buckets = materialize(
        spread(bucket_keys.select("bucket"), "bucket")
        .groupBy("bucket")
        .count()
        .filter("count > 1")
    )
    return null_safe_join(
        prefilter(bucket_keys, shared_buckets.select("bucket")),
        shared_buckets,
        ["bucket"],
    )


def _aggregate_bucket_members(bucket_keys: DataFrame) -> DataFrame:
    """Return one row per ``(bucket, node, length)``, with the ``first`` and ``last`` offset for substring keys.

    ``company`` is the total size of a line's buckets. Among near duplicates, it tends to peak for the least edited.
    """
    return (
        spread(bucket_keys, "node")
        .groupBy("bucket", "node", "length")
        .agg(
            F.min("offset").alias("first"),
            F.max("offset").alias("last"),
            F.max("count").alias("company"),
        )
        .withColumn("company", F.sum("company").over(Window.partitionBy("node")))
    )


def _find_components(
    members: DataFrame, line_texts: DataFrame, min_similarity: float, tile_lines: int
) -> DataFrame:
    """Return ``(node, component)`` by comparing members with one pivot per bucket, then outsiders with the rest.

    Any pivot gives the same components. Choosing the member with the highest ``company`` leaves few outsiders.
    """
    pivot_cols = (
        F.col(name).alias(f"other_{name}") for name in ("length", "first", "last")
    )
    pivot = F.max(F.struct("company", F.col("node").alias("other"), *pivot_cols))
    pivots = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("members")
    )
    members = members.drop("company")
    pivots = pivots.select("bucket", "pivot.*", "members").drop("company")
    with staged(
        null_safe_join(members, pivots, ["bucket"]).filter("node != other")
    ) as pivot_pairs:
        components = components_by_joins(
            _find_pivot_edges(pivot_pairs, line_texts, min_similarity)
        )
        load = F.ceil(F.col("length") / _PLACE_CHARACTERS).alias("load")
        large_buckets = pivot_pairs.filter("members > 2").select(
            *members.columns, "members", load
        )
        unresolved = _with_anchors(
            get_unresolved_buckets(large_buckets, components, tile_lines)
        )
    with staged(unresolved.drop("members", "load")) as unresolved:
        if unresolved.isEmpty():
            return components
        tile_edges = _find_edges_within_tiles(unresolved, line_texts, min_similarity)
    return (
        components
        if tile_edges.isEmpty()
        else components_by_joins(tile_edges.union(components))
    )


def _with_anchors(members: DataFrame) -> DataFrame:
    """Add ``anchor``, a hash of the line's largest substring bucket and this substring's offset relative to it.

    A long shared phrase puts the same pair in many buckets. Equal anchors mean the pair is also in the largest bucket
    at the same shift, so it can be skipped here. Anchors differ in that bucket and where there is no unique offset.
    """
    has_unique_offset = F.col("first") == F.col("last")
    largest_bucket = F.max(
        F.when(has_unique_offset, F.struct("members", "bucket", "first"))
    ).over(Window.partitionBy("node"))
    offset_hash = F.xxhash64("main.bucket", F.col("first") - F.col("main.first"))
    anchor = F.when(
        has_unique_offset & (F.col("bucket") != F.col("main.bucket")), offset_hash
    ).otherwise(F.col("node"))
    return (
        members.withColumn("main", largest_bucket)
        .withColumn("anchor", anchor)
        .drop("main")
    )


def _passes_length_filter(max_edits: Column, offsets: Column, other: Column) -> Column:
    """Check that ``max_edits`` covers a pair's length difference, both overall and around a shared substring.

    ``offsets`` and ``other`` hold the substring's ``first`` and ``last`` offset in each line. Moving an intact
    substring by ``shift`` requires at least ``|shift| + |length_diff - shift|`` edits.
    """
    length_diff = F.col("length") - F.col("other_length")
    min_shift = offsets["first"] - other["last"]
    max_shift = offsets["last"] - other["first"]
    can_align = (2 * min_shift <= length_diff + max_edits) & (
        2 * max_shift >= length_diff - max_edits
    )
    return (F.abs(length_diff) <= max_edits) & F.coalesce(can_align, F.lit(True))


def _build_pair_structs(*names: str) -> tuple[Column, Column]:
    """Build a struct of the named columns for each side of a pair."""
    return F.struct(*names), F.struct(
        *(F.col(f"other_{name}").alias(name) for name in names)
    )


def _find_pivot_edges(
    pivot_pairs: DataFrame, line_texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the matching ``(node, other)`` pairs. Each line has few pivots, so the texts are joined to every pair.

    Most of these pairs are near duplicates, so the upper bounds are checked first.
    """
    max_edits = _allowed_edits(min_similarity)
    candidates = pivot_pairs.filter(
        _passes_length_filter(max_edits, *_build_pair_structs("first", "last"))
    )
    pairs = materialize(
        candidates.select("node", "other", max_edits.alias("allowed")).distinct()
    )
    pairs_with_text = pairs.join(prefilter(line_texts, pairs.select("node")), "node")
    pairs_with_text = pairs_with_text.join(
        prefilter(line_texts.toDF("other", "other_wording"), pairs.select("other")),
        "other",
    )
    pair_cols = F.col("wording"), F.col("other_wording"), F.col("allowed")
    is_match = _is_upper_bound_within_limit(*pair_cols) | (
        ~lower_bound_exceeds_limit(*pair_cols) & _is_within_edit_distance(*pair_cols)
    )
    return pairs_with_text.filter(is_match).select("node", "other")


def _find_edges_within_tiles(
    members: DataFrame, line_texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the matching :func:`outsider_pairs`. Candidate pairs are verified in the join, never shuffled or stored.

    Texts are copied into the tiles, but only for members with at least one candidate. Each member carries a map of
    its ``earlier`` buckets, so a pair is compared only in the first bucket where it is a candidate.
    Most of these pairs are unrelated, so the lower bounds are checked first.
    """
    max_edits = _allowed_edits(min_similarity)
    pair_structs = _build_pair_structs("first", "last", "anchor")

    def is_candidate(member: Column, other: Column) -> Column:
        return (member["anchor"] != other["anchor"]) & _passes_length_filter(
            max_edits, member, other
        )

    is_bucket_candidate = F.expr(_IS_OPEN_PAIR) & is_candidate(*pair_structs)
    earlier_candidate_flags = F.map_values(
        F.map_zip_with(
            "earlier",
            "other_earlier",
            lambda _, member, other: is_candidate(member, other),
        )
    )
    is_first_occurrence = is_bucket_candidate & ~F.array_contains(
        earlier_candidate_flags, True
    ).eqNullSafe(True)
    texts = F.col("wording"), F.col("other_wording")
    exceeds_limit = lower_bound_exceeds_limit(
        *texts, max_edits
    ) | lower_bound_exceeds_limit(*reversed(texts), max_edits)
    # Use a single expression so the cheap predicates are evaluated before the text comparison.
    is_match = F.when(
        is_first_occurrence,
        ~exceeds_limit
        & (
            _is_upper_bound_within_limit(*texts, max_edits)
            | _is_within_edit_distance(*texts, max_edits)
        ),
    )

    outsiders, others, same_tile = _prepare_tile_join(members)
    left_candidates = outsiders.join(
        others, same_tile & is_bucket_candidate, "left_semi"
    ).select("bucket", "node")
    right_candidates = others.join(
        outsiders, same_tile & is_bucket_candidate, "left_semi"
    ).select("other_bucket", "other")
    candidates = members.join(
        left_candidates.union(right_candidates), ["bucket", "node"], "left_semi"
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_buckets = F.map_from_entries(
        F.collect_list(F.struct("bucket", pair_structs[0])).over(preceding_window)
    )
    with staged(
        _with_finer_tiles(candidates).withColumn("earlier", earlier_buckets)
    ) as candidates:
        pairs = outsider_pairs(
            candidates.join(prefilter(line_texts, candidates.select("node")), "node")
        )
        return materialize(pairs.filter(is_match).select("node", "other"))


def _with_finer_tiles(members: DataFrame) -> DataFrame:
    """Increase ``outer_blocks`` for buckets with long lines to spread their few slow comparisons across tasks."""
    n_rows = F.least(F.count("*"), F.lit(_ROWS_FOR_LONG_LINES)).alias("rows")
    long_line_buckets = (
        members.filter(F.col("length") > _LONG_LINE).groupBy("bucket").agg(n_rows)
    )
    joined = null_safe_join(members, long_line_buckets, ["bucket"], "left")
    return joined.withColumn("outer_blocks", F.greatest("outer_blocks", "rows")).drop(
        "rows"
    )


def outsider_pairs(members: DataFrame) -> DataFrame:
    """Pair each outsider once with every ``other`` member of its bucket that is in a different component.

    ``members`` comes from :func:`get_unresolved_buckets`. Outsiders form the rows of a grid and all members form its
    columns. The grid's tiles are distributed across all tasks to avoid skew from large buckets.
    """
    outsiders, others, same_tile = _prepare_tile_join(members)
    return outsiders.join(others, same_tile).filter(_IS_OPEN_PAIR)


def _prepare_tile_join(members: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Return outsiders replicated across their tile row, members across their tile column, and the join condition."""
    n_rows = F.col("outer_blocks")
    n_blocks = F.col("outer_blocks") + F.col("inner_blocks")
    # Even the smallest bucket has one outer and one inner block. Using a single tile reduces text replication.
    n_columns = F.when(n_blocks > 2, n_blocks).otherwise(1)
    row_tiles = assign_block(n_rows).alias("tile_row"), F.explode(
        all_block_ids(n_columns)
    ).alias("tile_column")
    column_tiles = F.explode(all_block_ids(n_rows)).alias("tile_row"), assign_block(
        n_columns
    ).alias("tile_column")
    payload_cols = [
        name for name in members.columns if name not in ("bucket", "node", "outsider")
    ]
    other_tile_cols, other_payload_cols = (
        [f"other_{name}" for name in names] for names in (_TILE, payload_cols)
    )
    outsiders = members.filter("outsider").select(
        "bucket", *row_tiles, "node", *payload_cols
    )
    others = members.select("bucket", *column_tiles, "node", *payload_cols, "outsider")
    others = others.toDF(
        *other_tile_cols, "other", *other_payload_cols, "other_outsider"
    )
    same_tile = F.expr(" AND ".join(f"{name} = other_{name}" for name in _TILE))
    return spread(outsiders, *_TILE), spread(others, *other_tile_cols), same_tile


def _allowed_edits(min_similarity: float) -> Column:
    return F.floor(
        F.greatest("length", "other_length") * (1 - min_similarity) + 1e-9
    ).cast("int")


def _is_upper_bound_within_limit(
    text: Column, other: Column, max_edits: Column
) -> Column:
    """Check whether an upper bound on the edit distance is at most ``max_edits``, as for most near duplicates."""

    def compute_replacement_cost(word: Column, other_word: Column) -> Column:
        return F.when(word == other_word, 0).otherwise(
            F.greatest(F.length(word), F.length(other_word)) + 1
        )

    costs = F.zip_with(
        F.split(text, " "), F.split(other, " "), compute_replacement_cost
    )
    word_level_bound = F.aggregate(costs, F.lit(0), lambda acc, cost: acc + cost)
    return (word_level_bound <= max_edits) | (
        edit_distance_upper_bound(text, other) <= max_edits
    )


def _is_within_edit_distance(text: Column, other: Column, max_edits: Column) -> Column:
    """Check for an edit distance of at most ``max_edits``. This is quadratic, so common affixes are trimmed first."""

    def trim_prefix_and_reverse(pair: Column, _: Column) -> Column:
        first_mismatch = F.array_position(
            F.zip_with(pair[0], pair[1], lambda x, y: x.eqNullSafe(y)), False
        )
        return F.transform(
            pair,
            lambda words: F.reverse(
                F.slice(words, first_mismatch.cast("int"), F.size(words))
            ),
        )

    def is_within_limit(pair: Column) -> Column:
        trimmed_texts = (
            F.array_join(F.array_append(pair[side], ""), " ") for side in (0, 1)
        )
        return F.call_function("levenshtein", *trimmed_texts, max_edits) >= 0

    pair = F.array(F.split(text, " "), F.split(other, " ")).cast("array<array<string>>")
    return F.aggregate(
        F.lit(["start", "end"]), pair, trim_prefix_and_reverse, is_within_limit
    )


def edit_distance_upper_bound(text: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance that is close to exact for near duplicates.

    The texts are split at matching substrings and compared segment by segment. Long segments count as fully replaced.
    """

    def build_state(pos: Column, other_pos: Column, edits: Column) -> Column:
        return F.array(pos, other_pos, edits).cast("array<int>")

    def accumulate_edits(state: Column, pos: Column, other_pos: Column) -> Column:
        max_length = F.greatest(pos - state[0], other_pos - state[1])
        segment = F.substring(text, state[0], pos - state[0])
        other_segment = F.substring(other, state[1], other_pos - state[1])
        return state[2] + F.when(
            max_length <= _LONGEST_STRETCH, F.levenshtein(segment, other_segment)
        ).otherwise(max_length)

    def advance_split(state: Column, index: Column) -> Column:
        pos = index * (2 * _CUT_CHARACTERS) + 1
        match_pos = F.position(
            F.substring(text, pos, F.lit(_CUT_CHARACTERS)), other, state[1]
        )
        return F.when(
            match_pos > 0,
            build_state(pos, match_pos, accumulate_edits(state, pos, match_pos)),
        ).otherwise(state)

    def finish(state: Column) -> Column:
        return accumulate_edits(state, F.length(text) + 1, F.length(other) + 1)

    # A sequence with an explicit step would prevent Spark from evaluating this inside a join.
    indices = F.sequence(
        F.lit(0),
        ((F.length(text) - _CUT_CHARACTERS) / (2 * _CUT_CHARACTERS)).cast("int"),
    )
    return F.aggregate(
        indices, build_state(F.lit(1), F.lit(1), F.lit(0)), advance_split, finish
    )


def lower_bound_exceeds_limit(text: Column, other: Column, max_edits: Column) -> Column:
    """Check whether a lower bound on the edit distance exceeds ``max_edits``, as for most unrelated texts.

    ``text`` is split from left to right into short segments that do not occur in ``other`` at any offset reachable
    within the limit. Each segment requires its own edit (Ehrenfeucht and Haussler, "A New Distance Metric on Strings
    Computable in Linear Time", 1988), so finding ``max_edits + 1`` segments is sufficient.
    """

    def has_too_many_segments(
        text_bytes: Column, padded_other: Column, edit_limit: Column
    ) -> Column:
        def find_segment_end(start: Column, _: Column) -> Column:
            def shorten_if_missing(best_size: Column, size: int) -> Column:
                segment = F.substring(text_bytes, start, F.lit(size))
                search_window = F.substring(padded_other, start, edit_limit + size)
                return F.call_function(
                    "if",
                    search_window.cast("string").contains(segment.cast("string")),
                    best_size,
                    F.lit(size),
                )

            # Becomes null once no missing segment is found, and stays null for the remaining steps.
            return start + reduce(
                shorten_if_missing, reversed(_PIECE_LENGTHS), F.lit(None)
            )

        return F.aggregate(
            F.sequence(F.lit(0), edit_limit), F.lit(1), find_segment_end
        ).isNotNull()

    # Pad by the maximum left shift so each search window starts at the same offset as its segment.
    max_left_shift = F.shiftright(max_edits + F.length(text) - F.length(other), 1)
    padding = F.repeat(F.lit("\n"), max_left_shift).cast("binary")
    texts = F.array(_last_byte_per_character(text)), F.array(
        F.concat(padding, _last_byte_per_character(other))
    )
    # Bind the three inputs as lambda arguments so they are evaluated once rather than per segment.
    return F.exists(
        F.array(max_edits),
        lambda n: F.zip_with(*texts, lambda x, y: has_too_many_segments(x, y, n))[0],
    )


def _last_byte_per_character(text: Column) -> Column:
    """Map each character to its last byte. Equal characters stay equal, and indexing takes constant time."""
    encoded = text.cast("binary")
    last_bytes = F.encode(
        F.regexp_replace(F.decode(encoded, "ISO-8859-1"), _LEADING_BYTES, ""),
        "ISO-8859-1",
    )
    return F.when(F.octet_length(text) == F.length(text), encoded).otherwise(last_bytes)


def _find_duplicate_positions(
    lines: DataFrame, duplicate_nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the position of every line except the first in its duplicate group."""
    assignments = components.union(components.select("component", "component")).union(
        duplicate_nodes.select("node", "node")
    )
    groups = materialize(
        assignments.groupBy("node").agg(F.min("component").alias("component"))
    )
    occurrences = prefilter(lines, groups.select("node")).join(groups, "node")
    occurrences = materialize(
        occurrences.select("component", F.struct(*_PLACE).alias("place"))
    )
    first_occurrences = occurrences.groupBy("component").agg(
        F.min("place").alias("first_place")
    )
    return (
        null_safe_join(occurrences, first_occurrences, ["component"])
        .filter("place != first_place")
        .select("place.*")
    )


def _remove_lines(docs: DataFrame, positions: DataFrame, output: str) -> DataFrame:
    removal_col_name = unique_column_name(docs, f"{output}_loss")
    lines_col_name = unique_column_name(docs, f"{output}_lines")
    removal = F.col(removal_col_name)
    lines = F.col(lines_col_name)
    removals = positions.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("line_no")).alias("numbers")
    )
    removals = removals.select(F.struct("*").alias(removal_col_name))
    join_condition = F.col("doc_id").eqNullSafe(removal["doc_id"]) & (
        F.xxhash64("text") == removal["text_hash"]
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removal["numbers"]
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return (
        docs.join(removals, join_condition, "left")
        .withColumn(lines_col_name, F.when(removal.isNotNull(), F.split("text", "\n")))
        .withColumn(
            "text", F.when(removal.isNull(), F.col("text")).otherwise(deduplicated_text)
        )
        .withColumn(
            output, F.coalesce(removal["numbers"], F.array().cast("array<int>"))
        )
        .drop(removal_col_name, lines_col_name)
    )
