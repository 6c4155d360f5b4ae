"""Remove exact and near-duplicate lines across a corpus, using only DataFrame expressions.

Identical lines are deduplicated first. Each distinct line is normalised and split into word n-grams. Candidates come
from prefix filtering: an edit changes only a few n-grams, so by the pigeonhole principle similar lines share one of
their first n-grams in any fixed order. N-grams are ordered by ascending frequency, so most lines have only unique
n-grams in their prefix and are pruned. Lines that share a prefix n-gram are verified by edit similarity, and each
connected component keeps its first occurrence.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    lpad,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.errors import RequestError
from tillstar.llm.buckets import PairComparator, group_similar
from tillstar.llm.frames import (
    ROW_STRUCT_COLUMN,
    wrap_in_struct,
    field,
    materialise,
    unwrap_struct,
)
from tillstar.llm.packing import (
    SMALL_ROW_GROUP_OPTIONS,
    pack_entries,
    sized_for_packing,
    unpack_entries,
    drop_singleton_keys,
)
from tillstar.operators.joins import (
    KEY_SAMPLE_FRACTION,
    estimate_size_bytes,
    skew_aware_join,
)
from tillstar.session import overridden, get_shuffle_partitions
from tillstar.storage import short_lived_folder

# These affect only performance. Longer n-grams match by chance less often, but each line needs more of them.
MAX_NGRAM_SIZE = 4
KEY_PASSES = 2
HOT_NGRAMS_PER_PARTITION = 8

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# The second class adds only the space. It also lists the Latin-1 word characters, which Java matches on a fast path.
# That fast path requires a greedy star; the enclosing possessive group still prevents backtracking.
_PHRASE_PATTERN = f"(?:[{_WORD_CHARACTERS}][{''.join(filter(str.isalnum, map(chr, range(256))))} ]*)++"
_FIRST_SYMBOL, _SYMBOLS = 0x10000, 0x100000
# An n-gram's key is a frequency rank that sorts rare n-grams first, followed by a digest.
_RANK_BITS, _DIGEST_BITS = 6, 42
_SKETCH_WORDS = 32
_LEAST_STRETCH_WORDS, _STRETCH_WORDS = 8, 500


def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    *,
    bits: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from every row and add ``n_lines`` and ``n_removed``, replacing columns of the same name.

    A line is normalised to lower-case tokens of letters and digits. Two lines are linked if their edit similarity,
    1 - word-level edit distance / word count of the longer line, is at least ``min_similarity``. No such pair is
    missed. Each connected component keeps the first line of the document with the smallest id. ``bits`` is the size of
    the word bitmap used to prune dissimilar pairs early; it affects only performance.

    Texts and lines are never truncated. Lines without a letter or digit are always kept, and a null text stays null
    with zero lines. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same
    id and text count as one document and get the same result. Empty input produces empty output.
    """
    if bits < 64 or bits % 64 or not 0 < min_similarity <= 1:
        raise RequestError(
            "bits must be a multiple of 64, and min_similarity above 0 and at most 1"
        )
    row_id = field(id_column)
    text = field(text_column)
    document_key = struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        xxhash64(text).alias("variant"),
    )
    rows = wrap_in_struct(docs).withColumn("document", document_key)
    texts = rows.select("document", text.alias("text"))

    with short_lived_folder(docs.sparkSession) as temp_dir:
        lines = _distinct_lines(texts).withColumn("node", monotonically_increasing_id())
        # Use a stronger codec: this is the largest table, and it stays on disk throughout every shuffle.
        with overridden(
            docs.sparkSession,
            {"spark.sql.parquet.compression.codec": "zstd", **SMALL_ROW_GROUP_OPTIONS},
        ):
            lines = materialise(lines, f"{temp_dir}/lines")
        lines_to_keep = materialise(
            _select_lines_to_keep(
                _compact_node_ids(lines.where("size > 0")), min_similarity, bits
            )
        )
    return _rebuild_texts(
        _hash_join(rows, lines_to_keep, "document", "left"), text_column
    )


def _select_lines_to_keep(
    lines: DataFrame, min_similarity: float, bits: int
) -> DataFrame:
    """For each ``document``, list in ``wanted`` the line numbers that are the first occurrence in their component."""
    comparator = PairComparator(
        load=partial(_encode_lines, lines, bits),
        plausible=partial(_passes_distance_bounds, bits, min_similarity),
        similar=partial(_is_similar, min_similarity),
        length=lambda sketch: sketch["size"],
        exhaustive=True,
    )
    components = group_similar(
        _build_candidate_buckets(lines, min_similarity), comparator
    )
    first_occurrences = components.groupBy("component").agg(
        min_by("node", struct("document", "number")).alias("node")
    )
    duplicates = components.join(first_occurrences, "node", "left_anti").selectExpr(
        "document", "number AS lost"
    )
    kept_line_numbers = array_except(
        collect_list("number"), collect_list("lost")
    ).alias("wanted")
    # Spark sorts these rows, which is much faster with a leading numeric key than with a struct alone.
    by_document = lines.unionByName(duplicates, allowMissingColumns=True).groupBy(
        "document.variant", "document"
    )
    return by_document.agg(kept_line_numbers).select("document", "wanted")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct ``line``, normalised to single-spaced words, with its word count and first occurrence."""
    texts = _force_single_evaluation(texts, "document")
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    by_digest = lines.groupBy(
        *(xxhash64(lit(seed), "line").alias(f"digest{seed}") for seed in range(2))
    )
    first_occurrences = by_digest.agg(
        F.min(struct("document", "number")).alias("first"),
        any_value("line").alias("line"),
    )
    normalised = trim(
        array_join(regexp_extract_all(lower("line"), lit(_PHRASE_PATTERN), 0), " ")
    )
    line = col("line")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return (
        first_occurrences.select("first.*", normalised.alias("line"))
        .withColumn(
            "line",
            when(line.contains("  "), regexp_replace(line, "  +", " ")).otherwise(line),
        )
        .withColumn("size", when(line == "", 0).otherwise(n_spaces + 1))
    )


def _force_single_evaluation(df: DataFrame, column: str) -> DataFrame:
    """Evaluate ``column`` once per row. Spark would otherwise defer it and recompute it per row of a later explode."""
    return df.withColumn(column, explode(array(column)))


def _compact_node_ids(lines: DataFrame) -> DataFrame:
    """Compact the sparse ids from ``monotonically_increasing_id`` so that ``node`` fits in fewer bits."""
    partition_id = shiftright("node", 33)
    row_index = col("node").bitwiseAND((1 << 33) - 1)
    max_partition_rows = (lines.agg(F.max(row_index)).first()[0] or 0) + 1
    return lines.withColumn("node", partition_id * max_partition_rows + row_index)


def _hash_join(
    many: DataFrame, build_side: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use a shuffle hash join to avoid sorting the wide side."""
    return many.join(build_side.hint("shuffle_hash"), key, how)


def _build_candidate_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``bucket`` and ``node`` rows such that every sufficiently similar pair of lines shares a bucket.

    Padded at both ends, n words have n + ngram_size - 1 n-grams, and an edit changes at most ``ngram_size`` of them.
    The longer line of a pair therefore loses at most ``n * ngram_size * (1 - min_similarity)`` n-grams, and
    ``ngram_size`` is chosen so that at least one remains. The shorter line shares the remaining n-grams, so the bound
    also holds for its own n. All shared n-grams are repeated n-grams, and the rarest of them is retained when a line
    drops its ``min_overlap - 1`` most frequent ones.
    """
    ngram_size = max(
        size
        for size in range(1, MAX_NGRAM_SIZE + 1)
        if size * (1 - min_similarity) <= 1
    )
    size = col("size")
    min_overlap = (
        size
        + ngram_size
        - 1
        - _max_edit_distance(min_similarity, size.cast("long") * ngram_size)
    )
    with short_lived_folder(lines.sparkSession) as temp_dir, overridden(
        lines.sparkSession, SMALL_ROW_GROUP_OPTIONS
    ):
        keys = _find_repeated_ngrams(lines, ngram_size, temp_dir)
        # The minimum overlap is smaller than every key, so it sorts first among a line's values.
        bounds = materialise(
            lines.select("node", min_overlap.cast("long").alias("value")),
            f"{temp_dir}/bounds",
        )
        return materialise(
            _deduplicate_buckets(
                _select_rarest_keys(keys.union(bounds), f"{temp_dir}/members")
            )
        )


def _select_rarest_keys(values: DataFrame, path: str) -> DataFrame:
    """Return a ``bucket`` and ``node`` row for each prefix key.

    A node's smallest ``value`` is its minimum overlap; the others are its n-gram keys.
    """
    key_bits = _RANK_BITS + _DIGEST_BITS
    node = col("node")
    n_entries, max_node_id = values.agg(count("*"), zeroifnull(F.max(node))).first()
    with sized_for_packing(
        values.sparkSession, estimate_size_bytes(values), n_entries
    ) as cells:
        cells = max(cells, (max_node_id >> (64 - key_bits)) + 1)
        entries = values.select(
            (node % cells).alias("cell"), expr(f"node DIV {cells} AS key"), "value"
        )
        prefix_keys = F.slice(
            "values",
            2,
            greatest(F.size("values") - get("values", 0).cast("int"), lit(0)),
        )
        members = unpack_entries(pack_entries(entries, key_bits), key_bits).select(
            explode(array_distinct(prefix_keys)).alias("bucket"),
            (col("key") * cells + col("cell")).alias("node"),
        )
        return materialise(members, path)


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct set of two or more members.

    Near-duplicates share most of their n-grams, but only need to be compared once.
    """
    digests = (
        bit_xor(xxhash64(lit(seed), "node")).alias(f"digest{seed}") for seed in range(2)
    )
    signatures = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), *digests)
        .where("size > 1")
    )
    distinct_buckets = materialise(
        signatures.groupBy("digest0", "digest1").agg(F.min("bucket").alias("bucket"))
    )
    return skew_aware_join(
        members,
        distinct_buckets,
        ["bucket"],
        spread_by="node",
        how="left_semi",
        growing=True,
    )


def _hash_ngrams(lines: DataFrame, ngram_size: int) -> DataFrame:
    """Return each n-gram's hash (``run``), its ``node``, and the pass (``part``) in which it is counted."""
    padded = lines.select(
        "node", split(concat("line", lit(" " * (ngram_size - 1))), " ").alias("words")
    )
    # With an inner explode, Spark would split each line a second time to check that the array is not empty.
    tokens = padded.select("*", posexplode_outer("words").alias("end", "word"))
    ngram_hash = xxhash64(
        "word", *(get("words", col("end") - offset) for offset in range(1, ngram_size))
    )
    return tokens.select(
        ngram_hash.alias("run"), "node", pmod(F.hash("word"), KEY_PASSES).alias("part")
    )


def _find_hot_ngrams(lines: DataFrame, ngram_size: int) -> list[int]:
    """Sample the lines to find n-grams frequent enough to cause task skew. The selection affects only performance."""
    counts = (
        _hash_ngrams(lines.sample(KEY_SAMPLE_FRACTION, seed=0), ngram_size)
        .groupBy("run")
        .count()
        .where("count > 1")
    )
    max_hot_ngrams = HOT_NGRAMS_PER_PARTITION * get_shuffle_partitions(
        lines.sparkSession
    )
    return [
        ngram_hash
        for ngram_hash, _ in counts.orderBy(desc("count"), "run").take(max_hot_ngrams)
    ]


def _find_repeated_ngrams(
    lines: DataFrame, ngram_size: int, temp_dir: str
) -> DataFrame:
    """Return the keys (``value``) of the repeated n-grams in each ``node``, materialised under ``temp_dir``.

    Most n-grams are unique, so they are shuffled and filtered in several passes.
    """
    n_ngrams, max_node_id = lines.agg(
        zeroifnull(F.sum(col("size") + ngram_size - 1)), zeroifnull(F.max("node"))
    ).first()
    with sized_for_packing(
        lines.sparkSession, estimate_size_bytes(lines), n_ngrams // KEY_PASSES
    ) as cells:
        compute_keys = partial(
            _key_repeated_ngrams,
            _find_hot_ngrams(lines, ngram_size),
            cells,
            max_node_id.bit_length(),
        )
        parts = (
            compute_keys(_hash_ngrams(lines, ngram_size).where(col("part") == part))
            for part in range(KEY_PASSES)
        )
        return reduce(
            DataFrame.union,
            (
                materialise(keys, f"{temp_dir}/{part}")
                for part, keys in enumerate(parts)
            ),
        )


def _key_repeated_ngrams(
    common: list[int], cells: int, node_bits: int, runs: DataFrame
) -> DataFrame:
    """Key each repeated n-gram by the lines containing it, so the n-grams two near-duplicates share get a single key.

    The hot n-grams in ``common`` sort last regardless of count, so they can be salted across dedicated cells, which
    have negative ids.
    """
    cell = when(_ngram_is_in(common), -1 - col("node") % cells).otherwise(
        shiftrightunsigned("run", 32) % cells
    )
    entries = runs.select(
        cell.alias("cell"), col("run").alias("key"), col("node").alias("value")
    )
    is_hot = col("cell") < 0
    repeated = unpack_entries(
        drop_singleton_keys(pack_entries(entries, node_bits), node_bits, is_hot),
        node_bits,
    )
    rank = when(is_hot, (1 << _RANK_BITS) - 1).otherwise(
        floor(2 * log2(F.size("values")))
    )
    digest = when(is_hot, xxhash64("key")).otherwise(xxhash64("values"))
    key = shiftleft(rank, _DIGEST_BITS).bitwiseOR(
        shiftrightunsigned(digest, 64 - _DIGEST_BITS)
    )
    keyed = _force_single_evaluation(repeated.withColumn("value", key), "value")
    return keyed.select(explode_outer("values").alias("node"), "value")


def _ngram_is_in(runs: list[int]) -> Column:
    """Check whether the n-gram hash ``run`` is in ``runs``. A bitmap rejects most misses before the slow set lookup."""
    if not runs:
        return lit(False)
    masks = [0] * len(runs)
    for ngram_hash in runs:
        masks[(ngram_hash >> 5) % len(runs)] |= 1 << (ngram_hash & 31)
    bitmap_sql, hashes_sql = (
        ", ".join(f"{number}L" for number in numbers) for numbers in (masks, runs)
    )
    prefilter_sql = f"bit_get(get(array({bitmap_sql}), int(pmod(shiftright(run, 5), {len(runs)}))), int(run & 31)) = 1"
    return expr(f"{prefilter_sql} AND run IN ({hashes_sql})")


def _encode_lines(lines: DataFrame, bits: int, nodes: DataFrame) -> DataFrame:
    """Load the lines for ``nodes``, hashing each word to one of 2^20 characters for a word-level ``levenshtein``."""
    symbols = transform(
        split("line", " "),
        lambda word: xxhash64(word).bitwiseAND(_SYMBOLS - 1).cast("int"),
    )
    selected = _hash_join(lines, nodes, "node").select(
        "node", "document", "number", symbols.alias("symbols")
    )
    code_points = transform(
        "symbols", lambda symbol: lpad(F.hex(_FIRST_SYMBOL + symbol), 8, "0")
    )
    content = decode(unhex(array_join(code_points, "")), "UTF-32")
    with_bit_positions = selected.withColumn(
        "places", array_distinct(transform("symbols", lambda symbol: symbol % bits))
    )
    encoded = _with_heavy_cells(with_bit_positions).select(
        "*", content.alias("content"), *_build_bitmap("places", bits)
    )
    bitmap_fields = [f"bitmap{i}" for i in range(bits // 64)]
    occupied = expr(" | ".join(bitmap_fields)).alias("occupied")
    short_content = when(F.size("symbols") <= _SKETCH_WORDS, col("content")).alias(
        "short"
    )
    sketch = struct(
        F.size("symbols").alias("size"),
        *bitmap_fields,
        occupied,
        "heavy",
        "repeats",
        short_content,
    )
    return encoded.select(
        "node", "document", "number", sketch.alias("sketch"), "content"
    )


def _build_bitmap(places: str, bits: int) -> list[Column]:
    """Build a ``bits``-wide bitmap with the positions in ``places`` set, as long columns ``bitmap0``, ``bitmap1``, etc."""
    merge_exprs = (
        f"if(shiftright(at, 6) = {i}, marked | shiftleft(1L, at), marked)"
        for i in range(bits // 64)
    )
    return [
        expr(f"aggregate({places}, 0L, (marked, at) -> {merge_expr}) AS bitmap{i}")
        for i, merge_expr in enumerate(merge_exprs)
    ]


def _with_heavy_cells(lines: DataFrame) -> DataFrame:
    """Hash ``symbols`` into 64 cells; add their median count ``repeats`` and a bitmask ``heavy`` of those reaching it.

    A plain bitmap is a weak filter for lines that repeat a few words many times. For all other lines, both are zero.
    """
    is_repetitive_sql = "2 * size(array_distinct(symbols)) <= size(symbols)"
    cell_count_sql = "cell -> struct(size(cells) - size(array_remove(cells, cell)) AS uses, shiftleft(1L, cell) AS mark)"
    heavy_mask_sql = "aggregate(tally, 0L, (marked, cell) -> marked | if(cell.uses >= repeats, cell.mark, 0L))"
    return (
        lines.withColumn(
            "cells",
            expr(
                f"if({is_repetitive_sql}, transform(symbols, symbol -> symbol % 64), array())"
            ),
        )
        .withColumn(
            "tally",
            expr(f"sort_array(transform(array_distinct(cells), {cell_count_sql}))"),
        )
        .withColumn(
            "repeats", expr("zeroifnull(get(tally, int(size(tally) / 2)).uses)")
        )
        .withColumn("heavy", expr(heavy_mask_sql))
        .drop("cells", "tally")
    )


def _passes_distance_bounds(
    bits: int, min_similarity: float, one: Column, other: Column
) -> Column:
    """Prefilter a pair of sketches using lower bounds on their edit distance.

    Each bit set by only one line costs an edit, as does each word by which that line is shorter. A heavy cell that is
    empty in the other line costs one edit per repeat. Short lines with a common template cluster in the same buckets,
    so their sketches include enough to verify them here.
    """
    max_length = greatest(one["size"], other["size"])
    max_edits = _max_edit_distance(min_similarity, max_length)
    bitmap_fields = [f"bitmap{i}" for i in range(bits // 64)]

    def compute_lower_bound(source: Column, target: Column) -> Column:
        def count_unmatched_bits(source_field: str, target_field: str) -> Column:
            return bit_count(
                source[source_field].bitwiseAND(bitwise_not(target[target_field]))
            )

        bitmap_bound = sum(count_unmatched_bits(name, name) for name in bitmap_fields)
        return (
            greatest(
                bitmap_bound,
                source["repeats"] * count_unmatched_bits("heavy", "occupied"),
            )
            + max_length
            - source["size"]
        )

    within_bounds = (compute_lower_bound(one, other) <= max_edits) & (
        compute_lower_bound(other, one) <= max_edits
    )
    return within_bounds & coalesce(
        _is_within_edit_distance(min_similarity, one["short"], other["short"]),
        lit(True),
    )


def _is_similar(min_similarity: float, one: Column, other: Column) -> Column:
    """Check edit similarity. The exact check is quadratic in length, so try a chunked upper bound first on long lines."""
    max_length = greatest(length(one), length(other))

    def passes_upper_bound(chunk_size: Column) -> Column:
        def add_chunk_distance(acc: Column, start: Column) -> Column:
            return acc + levenshtein(
                *(substring(line, start, chunk_size) for line in (one, other))
            )

        upper_bound = aggregate(
            sequence(lit(1), max_length, chunk_size), lit(0), add_chunk_distance
        )
        return (max_length > chunk_size) & (
            upper_bound < max_length * (1 - min_similarity) - 1
        )

    # Small chunks are cheapest, but large ones tolerate more misalignment. Each encoded word takes four bytes.
    small_chunk_size = _LEAST_STRETCH_WORDS + sqrt(octet_length(one) / 4).cast("int")
    return (
        passes_upper_bound(small_chunk_size)
        | passes_upper_bound(lit(_STRETCH_WORDS))
        | _is_within_edit_distance(min_similarity, one, other)
    )


def _is_within_edit_distance(
    min_similarity: float, one: Column, other: Column
) -> Column:
    max_length = greatest(length(one), length(other))
    return (
        call_function(
            "levenshtein", one, other, _max_edit_distance(min_similarity, max_length)
        )
        >= 0
    )


def _max_edit_distance(min_similarity: float, words: Column) -> Column:
    # The epsilon stops floating-point error in fractions such as 1 - 0.8 from lowering the result by one edit.
    return floor(words * (1 - min_similarity) + 1e-9).cast("int")


def _has_words(line: Column) -> Column:
    """Check whether a line has any word character. A regex decodes its entire input, so try a short prefix first."""
    return substring(line, 1, 8).rlike(f"[{_WORD_CHARACTERS}]") | line.rlike(
        f"[{_WORD_CHARACTERS}]"
    )


def _rebuild_texts(rows: DataFrame, text_column: str) -> DataFrame:
    """Rebuild each text from its ``wanted`` lines and those that have no words."""
    with_lines = rows.select(
        ROW_STRUCT_COLUMN, "wanted", split(field(text_column), "\n").alias("lines")
    )
    wordless_line_numbers = transform(
        "lines", lambda line, index: when(~_has_words(line), index)
    )
    kept_line_numbers = sort_array(
        concat(array_compact(wordless_line_numbers), coalesce("wanted", array()))
    )
    return unwrap_struct(
        with_lines.withColumn("staying", kept_line_numbers),
        **{
            text_column: array_join(
                transform("staying", lambda index: get("lines", index)), "\n"
            )
        },
        n_lines=zeroifnull(array_size("lines")).cast("long"),
        n_removed=zeroifnull(array_size("lines") - array_size("staying")).cast("long"),
    )
