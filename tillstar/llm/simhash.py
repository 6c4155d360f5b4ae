"""SimHash fingerprints built from DataFrame expressions that run in whole-stage codegen.

Each fingerprint bit is the majority vote of that bit across the hashes of a set of words. One sum per bit would be
slow, so several vote counters are packed into the lanes of a single long, and words are processed three at a time.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.session import get_shuffle_partitions


def simhash(word_sets: DataFrame, bits: int, lane_bits: int = 32) -> DataFrame:
    """Replace each row's distinct ``words`` with their ``fingerprint``, an array of ``bits / 64`` longs.

    The remaining columns must form a unique key. Rows without words are dropped, and each row must have fewer than
    ``2 ** (lane_bits - 1)`` words. The lane width affects performance but not the result.
    """
    keys = word_sets.drop("words").columns
    parts = range(bits // 64)
    shifts = range(lane_bits)
    low_bit_mask = f"{sum(1 << lane for lane in range(0, 64, lane_bits))}L"

    def move_lane_bit(value: str, source: int, target: int) -> str:
        """Build SQL that extracts bit ``source`` from each lane of ``value`` and shifts it to bit ``target``."""
        return f"shiftleft(shiftright({value}, {source}) & {low_bit_mask}, {target})"

    totals = {"voters": "max(remaining)"}
    for part, shift in itertools.product(parts, shifts):
        totals[f"votes{part}_{shift}"] = (
            f"sum({move_lane_bit(f'units{part}', shift, 0)} | {move_lane_bit(f'twos{part}', shift, 1)})"
        )
    aggregates = (
        expr(f"coalesce({total}, 0) AS {name}") for name, total in totals.items()
    )
    votes = _count_triplet_votes(word_sets, keys, parts).groupBy(*keys).agg(*aggregates)
    # This coalesce merges no partitions. It ends the codegen stage, whose method would be too large to JIT-compile.
    votes = votes.coalesce(get_shuffle_partitions(word_sets.sparkSession)).where(
        "voters > 0"
    )

    # Bias the counters so that a lane's second-highest bit is set exactly when more than half of the words voted for it.
    majority_bit = lane_bits - 2
    votes = votes.selectExpr(
        "*",
        f"({2**majority_bit - 1} - shiftright(voters, 1)) * {low_bit_mask} AS head_start",
    )
    part_exprs = (
        " | ".join(
            move_lane_bit(f"votes{part}_{shift} + head_start", majority_bit, shift)
            for shift in shifts
        )
        for part in parts
    )
    return votes.selectExpr(*keys, f"array({', '.join(part_exprs)}) AS fingerprint")


def _count_triplet_votes(
    word_sets: DataFrame, keys: list[str], parts: range
) -> DataFrame:
    """Return one row per three words, with per-bit vote counts as full-adder sum (``units``) and carry (``twos``)."""
    offsets = {"a": 0, "b": 1, "c": 2}
    word_hashes = (
        f"xxhash64(get(words, at + {offset})) AS {word}"
        for word, offset in offsets.items()
    )
    part_hashes = (
        f"if(remaining > {offset}, xxhash64({word}, {part}), 0) AS {word}{part}"
        for (word, offset), part in itertools.product(offsets.items(), parts)
    )
    sum_bits = (f"a{part} ^ b{part} ^ c{part} AS units{part}" for part in parts)
    carry_bits = (
        f"(a{part} & b{part}) | (c{part} & (a{part} | b{part})) AS twos{part}"
        for part in parts
    )
    return (
        word_sets.selectExpr("*", "explode(sequence(0, size(words), 3)) AS at")
        .selectExpr(*keys, "size(words) - at AS remaining", *word_hashes)
        .selectExpr(*keys, "remaining", *part_hashes)
        .selectExpr(*keys, "remaining", *sum_bits, *carry_bits)
    )
