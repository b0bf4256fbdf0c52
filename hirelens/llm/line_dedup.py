"""Corpus-wide near-duplicate line removal, keeping the first occurrence.

This is an exact set-similarity self-join (Xiao et al., 2008) using only column expressions:

1. Count the lines containing each token and sort every line's tokens by ascending frequency.
   Two similar lines must then share a token in their short prefixes.
2. Deduplicate identical lines, keeping the earliest.
3. Join lines on prefix tokens, pruning nearly all pairs with the length filter, the positional
   filter and a bitmap filter (Sandes et al., 2017). None of them produces false negatives.
4. Fetch the text of the remaining candidates and verify their Jaccard similarity.

One earlier match is enough to remove a line, so lines are first compared with a few early ones.
This resolves a large cluster of near duplicates without generating all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.documents import document_key, with_document_key
from hirelens.primitives.joins import attach
from hirelens.storage.scratch import release, materialise_as_parquet

DEFAULT_NUM_COUNTERS = 1 << 19
# A token is a 32-bit integer: the frequency level in the top seven bits, then the word's hash.
# Colliding words are still counted separately, so collisions add candidates but never drop one.
_HASH_BITS = 25
_LOWEST_LEVEL = -64
_TOP_LEVEL = 63
_LEVELS_PER_DOUBLING = 3
# Tokens found in more lines than this skip the screening semi-join, which bounds its bucket sizes.
_MOST_SCREENED = 1 << 16
# Extend the prefix by one token per this many in the line; the required overlap grows to match.
_TOKENS_PER_EXTRA_PREFIX_TOKEN = 64
# Lines with more tokens than this saturate a single 64-bit bitmap, so they get a second one.
_SINGLE_BITMAP_MAX_TOKENS = 64
# Number of sub-buckets per MinHash bucket, and the minimum size for a sub-bucket to get a leader.
_SHARES, _LEAST_LED = 4, 4
_BLOOM_BLOCK_BITS = 20
_SIGNATURE_COLUMNS = ("size", "bitmap", "half_bitmap")


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Apply :func:`compute_line_removals` to ``docs``, updating ``n_chars`` if present."""
    rows = _rewrite_texts(docs, threshold, counters)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return rows.select(row.alias("row")).select("row.*")


def compute_line_removals(
    docs: DataFrame, threshold: float = 0.8, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_removed``.

    Lines end at LF or CRLF. A line's tokens are its distinct lower-case words, split on spaces and
    tabs. A line is removed if any earlier line, removed or not, has a Jaccard similarity of at
    least ``threshold`` with it. Lines are ordered by ``doc_id`` (nulls first) and then by line
    number; different texts with the same id are ordered by their hash.

    Lines without words are kept. A null text stays null and has no lines, and a document that loses
    all its lines is kept with an empty text. Rows with the same id and text count as one document
    and get the same result. ``counters`` is the size of the token frequency sketch, a power of two
    that affects only performance.
    """
    rows = _rewrite_texts(docs, threshold, counters)
    return rows.select("row.doc_id", "text", "n_lines", "n_removed")


def _rewrite_texts(docs: DataFrame, threshold: float, counters: int) -> DataFrame:
    if not 0.1 <= threshold <= 1:
        raise ValueError(f"The threshold must be between 0.1 and 1, not {threshold}")
    retained = _retained_line_numbers(
        docs, Fraction(threshold).limit_denominator(1000), counters
    )
    rows = with_document_key(docs).join(retained, "document", "left")
    rows = rows.select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
    )
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    text = F.array_join(
        F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
    )
    return rows.select(
        "row",
        F.when(n_lines > 0, text).alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept")).alias("n_removed"),
    )


def _retained_line_numbers(
    docs: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    """Return the sorted line numbers to retain for each ``document``."""
    # Read twice. Caching is cheaper than checkpointing, and a lost partition is simply recomputed.
    hashed_lines = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        hashed_lines.count()
        distinct_lines = materialise_as_parquet(
            _distinct_lines(hashed_lines, threshold, counters)
        )
    finally:
        hashed_lines.unpersist(blocking=True)
    digests = materialise_as_parquet(_find_matchable_digests(distinct_lines, threshold))
    candidates = materialise_as_parquet(
        _bloom_prefilter(distinct_lines, digests, "digest").join(
            digests, "digest", "left_semi"
        )
    )
    texts = materialise_as_parquet(_fetch_line_texts(candidates, docs))

    unmatched, matches = candidates, []
    for generate_pairs in (
        _first_in_bucket_candidates,
        _best_leader_candidates,
        _generate_candidate_pairs,
    ):
        pairs = generate_pairs(unmatched, candidates, threshold)
        matches.append(
            materialise_as_parquet(_verify_candidates(pairs, texts, threshold))
        )
        unmatched = candidates.join(
            reduce(DataFrame.union, matches), "place", "left_anti"
        )

    retained = materialise_as_parquet(
        _group_unmatched_line_numbers(
            reduce(DataFrame.union, matches, distinct_lines.select("place"))
        )
    )
    release(distinct_lines, digests, candidates, texts, *matches)
    return retained


def _group_unmatched_line_numbers(lines: DataFrame) -> DataFrame:
    """Collect, per ``document``, the line numbers whose ``place`` occurs once rather than twice."""
    # Each line toggles one bit of a mask, so 64 lines are aggregated and shuffled as a single long.
    line_no = F.col("place.line_no")
    masks = lines.groupBy("place.document", line_no.bitwiseAND(~63).alias("start")).agg(
        F.bit_xor(_bit_at(line_no)).alias("bits"), F.max(line_no).alias("end")
    )
    line_numbers = F.filter(
        F.sequence("start", "end"), lambda i: masks.bits.bitwiseAND(_bit_at(i)) != 0
    )
    sorted_line_numbers = F.sort_array(F.flatten(F.collect_list(line_numbers)))
    return masks.groupBy("document").agg(sorted_line_numbers.alias("kept"))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's location (``place``), text ``digest`` and distinct word ``hashes``."""
    lines = docs.select(document_key(), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Deduplicate words by 64-bit hash, which is faster than by string, then truncate to 32 bits.
    hashes_64 = F.array_distinct(
        F.transform(_split_line("line"), lambda word: F.xxhash64(word))
    )
    return lines.withColumn(
        "wide", F.array_remove(hashes_64, F.xxhash64(F.lit("")))
    ).select(
        F.struct("document", "line_no").alias("place"),
        F.xxhash64("line").alias("digest"),
        F.size("wide").cast("long").alias("size"),
        F.transform(
            "wide", lambda word_hash: F.shiftright(word_hash, 32).cast("int")
        ).alias("hashes"),
    )


def _distinct_lines(
    hashed_lines: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    """Return each distinct line's earliest ``place``, ``digest``, signature and ``prefix``."""

    def encode_token(word_hash: Column) -> Column:
        level_bits = F.shiftleft(
            F.get("levels", word_hash.bitwiseAND(counters - 1)), _HASH_BITS
        )
        hash_bits = F.shiftrightunsigned(word_hash, 32 - _HASH_BITS)
        # Making the token non-nullable lets Spark sort the array as primitives.
        return F.coalesce(level_bits.bitwiseOR(hash_bits), F.lit(0))

    def build_bitmap(to_bit: Callable[[Column], Column]) -> Column:
        empty = F.lit(0).cast("long")
        return F.aggregate(
            "hashes", empty, lambda acc, word_hash: acc.bitwiseXOR(to_bit(word_hash))
        )

    size, (numerator, denominator) = F.col("size"), threshold.as_integer_ratio()
    half_bitmap = build_bitmap(
        lambda word_hash: _bit_at(word_hash, F.shiftrightunsigned(word_hash, 31))
    )
    # "levels" is referenced once, so the optimiser inlines it instead of copying it into each row.
    tokenized = hashed_lines.withColumn(
        "levels", _build_frequency_sketch(hashed_lines, counters)
    ).select(
        "place",
        "digest",
        size,
        build_bitmap(_bit_at).alias("bitmap"),
        F.when(size > _SINGLE_BITMAP_MAX_TOKENS, half_bitmap).alias("half_bitmap"),
        F.sort_array(F.transform("hashes", encode_token)).alias("tokens"),
    )

    prefix_length = (
        F.floor(size * (denominator - numerator) / denominator)
        + 1
        + _extra_prefix_length(size)
    )
    blank_line_key = F.when(size == 0, F.col("place")).alias("wordless")
    return (
        tokenized.withColumn("prefix", F.slice("tokens", 1, prefix_length.cast("int")))
        .groupBy("digest", *_SIGNATURE_COLUMNS, blank_line_key)
        .agg(F.min("place").alias("place"), F.first("prefix").alias("prefix"))
        .drop("wordless")
    )


def _build_frequency_sketch(hashed_lines: DataFrame, counters: int) -> Column:
    """Build an array of ``counters`` bytes holding the log-scaled line count of each hash slot."""
    hashes = hashed_lines.select(F.explode("hashes").alias("hash"))
    slot_counts = hashes.groupBy(
        F.col("hash").bitwiseAND(counters - 1).alias("id")
    ).count()
    dense_counts = (
        hashed_lines.sparkSession.range(counters)
        .join(slot_counts, "id", "left")
        .fillna(0)
    )
    entries = F.collect_list(
        F.col("id") * 128 + (_quantise_count(F.col("count")) - _LOWEST_LEVEL)
    )
    levels = F.transform(
        F.sort_array(entries), lambda entry: entry % 128 + _LOWEST_LEVEL
    )
    return dense_counts.agg(levels.cast("array<tinyint>")).scalar()


def _quantise_count(count: Column) -> Column:
    level = _LOWEST_LEVEL + F.ceil(F.log2(count + 1) * _LEVELS_PER_DOUBLING)
    return F.least(level, F.lit(_TOP_LEVEL)).cast("byte")


def _find_matchable_digests(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``digest`` of each line that may have a match; a semi-join avoids emitting pairs."""
    base_prefix = F.slice(
        "prefix",
        1,
        (F.size("prefix") - _extra_prefix_length(F.col("size"))).cast("int"),
    )
    postings = _postings(lines.withColumn("prefix", base_prefix), "digest")
    max_level = _quantise_count(F.lit(_MOST_SCREENED))
    rare_postings = postings.filter(F.shiftright("token", _HASH_BITS) <= max_level)
    # Both sides have the same plan, so Spark reuses one shuffle.
    join_condition = _passes_filters(threshold) & (
        F.col("one.digest") != F.col("other.digest")
    )
    matched = rare_postings.alias("one").join(
        rare_postings.alias("other"), join_condition, "left_semi"
    )
    unscreened = lines.filter(
        F.shiftright(F.array_max("prefix"), _HASH_BITS) > max_level
    )
    return matched.select("digest").union(unscreened.select("digest")).distinct()


def _fetch_line_texts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each ``place``."""
    locations = lines.groupBy("place.document").agg(
        F.collect_list("place").alias("places")
    )
    texts = _bloom_prefilter(
        docs.select(document_key(), "text"), lines.select("place.document"), "document"
    )
    joined = attach(texts, locations, ["document"], "inner")

    def extract_lines(doc_lines: Column) -> Column:
        return F.transform(
            "places",
            lambda place: F.struct(
                place.alias("place"), F.get(doc_lines, place.line_no).alias("line")
            ),
        )

    # Wrapping in a one-element array splits each text once, however many lines are extracted.
    extracted = F.flatten(F.transform(F.array(F.split("text", "\n")), extract_lines))
    return joined.select(F.inline(extracted)).distinct()


def _bloom_prefilter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` for an exact join with a fixed-size Bloom filter of ``lookup``'s keys."""
    block = F.shiftrightunsigned(F.xxhash64(key), 64 - _BLOOM_BLOCK_BITS)
    bit = _bit_at(F.hash(key))
    bloom_filter = lookup.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits"))
    might_contain = (block == F.col("block")) & (F.col("bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _prefix_minhash() -> Column:
    """Return the MinHash of a line's prefix, a bucket key that similar lines usually share."""
    return F.array_min(F.transform("prefix", lambda token: F.xxhash64(token))).alias(
        "pick"
    )


def _first_in_bucket_candidates(
    lines: DataFrame, others: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each line with the earliest in its MinHash bucket, if the pair passes the filters."""
    earliest = F.min(F.struct("place", *_SIGNATURE_COLUMNS)).alias("first")
    first_per_bucket = (
        others.groupBy(_prefix_minhash()).agg(earliest).select("pick", "first.*")
    )
    # The null-safe join key forces a new shuffle on both sides, so a skewed bucket can be split.
    same_bucket = F.col("one.pick").eqNullSafe(F.col("other.pick"))
    joined = (
        lines.select("*", _prefix_minhash())
        .alias("one")
        .join(first_per_bucket.alias("other"), same_bucket)
    )
    candidates = joined.filter(
        _passes_bitmap_and_length_filters(threshold)
        & (F.col("other.place") < F.col("one.place"))
    )
    return candidates.select("one.place", F.col("other.place").alias("earlier"))


def _best_leader_candidates(
    lines: DataFrame, others: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each line with its closest leader, the earliest line of a large MinHash sub-bucket."""
    sub_buckets = others.groupBy(
        _prefix_minhash(), F.pmod(F.xxhash64("place"), F.lit(_SHARES))
    ).agg(
        F.min(F.struct("place", *_SIGNATURE_COLUMNS, "prefix")).alias("first"),
        F.count("*").alias("lines"),
    )
    leaders = sub_buckets.filter(F.col("lines") >= _LEAST_LED).select("first.*")
    nearest = F.min_by("earlier", F.struct("unshared", "earlier")).alias("earlier")
    return (
        _generate_candidate_pairs(lines, leaders, threshold)
        .groupBy("place")
        .agg(nearest)
    )


def _generate_candidate_pairs(
    lines: DataFrame, others: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each line's ``place`` with every ``earlier`` one that passes the filters."""
    left_postings = _postings(lines, "place").alias("one")
    right_postings = _postings(others, "place").alias("other")
    earlier = F.col("other.place")
    joined = left_postings.join(
        right_postings, _passes_filters(threshold) & (earlier < F.col("one.place"))
    )
    overlap_counts = joined.groupBy(
        "one.place",
        earlier.alias("earlier"),
        _symmetric_difference_lower_bound().alias("unshared"),
        (1 + _extra_prefix_length(F.least("one.size", "other.size"))).alias("needed"),
    ).count()
    return overlap_counts.filter(F.col("count") >= F.col("needed"))


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``place`` that meets the Jaccard threshold with an ``earlier`` candidate."""
    lines = pairs.join(texts.alias("one"), "place")
    lines = lines.join(texts.alias("other"), F.col("earlier") == F.col("other.place"))
    word_sets = lines.select(
        "one.place", _words("one.line").alias("a"), _words("other.line").alias("b")
    )
    is_similar = _meets_threshold(
        F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b"), threshold
    )
    match_flags = word_sets.groupBy("place").agg(F.bool_or(is_similar).alias("similar"))
    return match_flags.filter("similar").select("place")


def _meets_threshold(overlap: Column, sizes: Column, threshold: Fraction) -> Column:
    """Check the Jaccard threshold given two lines' token ``overlap`` and summed ``sizes``."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (denominator + numerator)
        >= sizes.cast("long") * numerator
    )


def _symmetric_difference_lower_bound() -> Column:
    """Return a lower bound on the tokens in only one of two lines; each flips one bitmap bit."""
    bitmap_diff = F.col("one.bitmap").bitwiseXOR(F.col("other.bitmap"))
    half_diff = F.col("one.half_bitmap").bitwiseXOR(F.col("other.half_bitmap"))
    half_diff = F.coalesce(half_diff, F.lit(0).cast("long"))
    return F.bit_count(half_diff) + F.bit_count(bitmap_diff.bitwiseXOR(half_diff))


def _passes_bitmap_and_length_filters(threshold: Fraction) -> Column:
    """Check whether the lines aliased ``one`` and ``other`` pass the bitmap and length filters."""
    sizes = F.col("one.size") + F.col("other.size")
    length_filter = _meets_threshold(
        F.least("one.size", "other.size"), sizes, threshold
    )
    return (
        _meets_threshold(
            sizes - _symmetric_difference_lower_bound(), sizes * 2, threshold
        )
        & length_filter
    )


def _passes_filters(threshold: Fraction) -> Column:
    """Check that two postings share a token and pass the bitmap, length and positional filters."""
    sizes = F.col("one.size"), F.col("other.size")
    remaining_tokens = F.least(
        sizes[0] - F.col("one.position"), sizes[1] - F.col("other.position")
    )
    positional_filter = _meets_threshold(
        remaining_tokens + _extra_prefix_length(F.least(*sizes)),
        sizes[0] + sizes[1],
        threshold,
    )
    return (
        (F.col("one.token") == F.col("other.token"))
        & _passes_bitmap_and_length_filters(threshold)
        & positional_filter
    )


def _postings(lines: DataFrame, id_col: str) -> DataFrame:
    """Explode prefixes to one row per ``token``, with its ``position`` and the line's signature."""
    return lines.select(
        id_col, *_SIGNATURE_COLUMNS, F.posexplode("prefix").alias("position", "token")
    )


def _words(line_col: str) -> Column:
    return F.array_except(_split_line(line_col), F.array(F.lit("")))


def _split_line(line_col: str) -> Column:
    """Split a line into lower-case words; extra whitespace yields empty strings."""
    # Splitting on a single literal character avoids the regex engine and is by far the fastest.
    trimmed = F.when(
        F.col(line_col).endswith("\r"), F.rtrim(line_col, F.lit("\r"))
    ).otherwise(F.col(line_col))
    normalised = F.replace(trimmed, F.lit("\t"), F.lit(" "))
    return F.split(F.lower(normalised), " ")


def _bit_at(place: Column, value: Column | int = 1) -> Column:
    """Return ``value`` as a long, shifted left by ``place`` modulo 64."""
    return F.call_function("shiftleft", F.lit(value).cast("long"), place)


def _extra_prefix_length(size: Column) -> Column:
    return F.floor(size / _TOKENS_PER_EXTRA_PREFIX_TOKEN)
