"""SimHash fingerprints (Charikar 2002) and near-duplicate detection (Manku et al. 2007)."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.columns import row_struct
from roadrhythm.operators.joins import join_lookup
from roadrhythm.scratch import materialize

BITS = 64
RADIUS = 3
KEY_BLOCKS = 3
MAX_TERM_WEIGHT = 16
CELL_SIZE = 256

_WORD = r"[\p{L}\p{M}\p{N}]+"


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 2
) -> DataFrame:
    """Return ``keys`` and a 64-bit ``fingerprint`` for each distinct row of ``keys`` and ``text``.

    Terms are the text's distinct shingles of ``shingle_size`` lowercase words. Each term's hash is
    weighted by the term's length (capped at `MAX_TERM_WEIGHT`), since longer terms are rarer. A
    fingerprint therefore depends only on its text and is comparable across runs. Tied bits are 0.

    A text with fewer words forms a single shingle, and a text with no words is itself the only
    term. Null or empty text has fingerprint 0. Null keys are kept, and rows are deduplicated.
    """
    aliases = [f"key_{i}" for i in range(len(keys))]
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        *(F.col(key).alias(alias) for key, alias in zip(keys, aliases, strict=True)),
        text.alias("text"),
        F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0).alias("words"),
    )
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_size, F.lit(0))),
        lambda start: F.concat_ws(
            " ", *(F.get("words", start + i) for i in range(shingle_size))
        ),
    )
    terms = F.when(F.size("words") > 0, F.array_distinct(shingles)).otherwise(
        F.array("text")
    )
    weighted = (
        tokenized.select(
            *aliases, F.xxhash64("text").alias("version"), terms.alias("terms")
        )
        # A plain explode would add a filter that computes the terms a second time.
        .select(*aliases, "version", F.explode_outer("terms").alias("term")).withColumn(
            "weight", F.least(F.length("term"), F.lit(MAX_TERM_WEIGHT))
        )
    )
    key_cols = (
        F.col(alias).alias(key) for key, alias in zip(keys, aliases, strict=True)
    )
    return fingerprint_weighted_terms(weighted, [*aliases, "version"]).select(
        *key_cols, "fingerprint"
    )


def fingerprint_weighted_terms(
    terms: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Aggregate ``terms`` (``term``, integer ``weight``) into one ``fingerprint`` per ``keys``.

    A bit is set if the terms whose hash has that bit carry more than half of the total weight. Each
    bit has its own 64-bit sum, so a key may repeat any number of times. Null weights are ignored.
    """
    hashed = terms.withColumn("term", F.xxhash64("term"))
    sums = [
        F.expr(f"sum((shiftright(term, {bit}) & 1) * weight)") for bit in range(BITS)
    ]
    totals = hashed.groupBy(*keys).agg(
        F.array(sums).alias("ayes"), F.sum("weight").alias("weight")
    )

    def to_bit(bit_weight: Column, bit: Column) -> Column:
        is_set = F.zeroifnull((bit_weight * 2 > F.col("weight")).cast("long"))
        return F.call_function("shiftleft", is_set, bit)

    bits = F.aggregate(
        F.transform("ayes", to_bit), F.lit(0).cast("long"), lambda a, b: a + b
    )
    return totals.select(*keys, bits.alias("fingerprint"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the key bits of each permuted table as signed 64-bit masks.

    Fingerprints within the radius differ in at most ``radius`` of ``radius + key_blocks`` blocks.
    With one table per combination of ``key_blocks`` blocks, they share a key in at least one table.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(f"radius and key_blocks must cut {BITS} bits into blocks")
    num_blocks = radius + key_blocks
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = (sum(combination) for combination in combinations(block_masks, key_blocks))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def find_near_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """For each distinct ``fingerprint``, find all others within Hamming distance ``radius``.

    Each neighbour appears exactly once, in ``near`` arrays that may span several rows. Fingerprints
    that are null or have no neighbours are omitted, and the input is deduplicated first. To handle
    skew, hot keys are salted into cells of about ``cell_size``, which are compared in separate
    tasks.
    """
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    neighbours = _find_near_rows(distinct, radius, key_blocks, cell_size)
    return neighbours.selectExpr("fingerprint", "near.fingerprint AS near")


def _find_near_rows(
    distinct: DataFrame, radius: int, key_blocks: int, cell_size: int
) -> DataFrame:
    """Like `find_near_fingerprints`, but the ``near`` arrays contain full rows of ``distinct``."""
    masks = F.lit(table_masks(radius, key_blocks)).cast("array<long>")
    join_keys = ["table", "key"]
    masked = distinct.select("*", F.posexplode(masks).alias("table", "mask"))
    entries = masked.selectExpr(*distinct.columns, "table", "fingerprint & mask AS key")
    collisions = materialize(entries.groupBy(*join_keys).count().filter("count > 1"))
    cells = (
        join_lookup(
            entries, collisions, join_keys, ["fingerprint"], key_counts=collisions
        )
        .withColumn("cells", F.ceil(F.col("count") / cell_size))
        .groupBy(
            *join_keys,
            "cells",
            F.pmod(F.xxhash64("fingerprint"), "cells").alias("cell"),
        )
        .agg(F.collect_list(F.struct(*distinct.columns)).alias("members"))
    )
    probes = cells.selectExpr(
        *join_keys,
        "members.fingerprint AS probes",
        "explode(sequence(0, cells - 1)) cell",
    )
    joined = probes.join(cells, [*join_keys, "cell"]).withColumn(
        "fingerprint", F.explode("probes")
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = F.col("fingerprint").bitwiseXOR(candidate.fingerprint)
        earlier_masks = F.slice(masks, 1, F.col("table"))
        already_compared = F.exists(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return F.bit_count(diff_bits).between(1, radius) & ~already_compared

    matches = joined.select(
        "fingerprint", F.filter("members", is_new_neighbour).alias("near")
    )
    return matches.filter(F.size("near") > 0)


def count_neighbours(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add or overwrite ``neighbours`` in ``fingerprints`` (``doc_id``, ``fingerprint``).

    The column counts other documents within Hamming distance ``radius``, including exact
    duplicates, and is 0 for a null fingerprint. Rows with the same id and fingerprint count once.
    """
    docs = (
        fingerprints.select("doc_id", "fingerprint")
        .dropna(subset="fingerprint")
        .distinct()
    )
    doc_counts = materialize(
        docs.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )
    matches = _find_near_rows(doc_counts, radius, KEY_BLOCKS, CELL_SIZE)
    near = matches.selectExpr(
        "fingerprint", "aggregate(near.copies, 0L, (a, b) -> a + b) AS found"
    )
    exact = doc_counts.filter("copies > 1").selectExpr(
        "fingerprint", "copies - 1 AS found"
    )
    counts = (
        near.unionByName(exact)
        .groupBy("fingerprint")
        .agg(F.sum("found").alias("found"))
    )
    counts = materialize(counts)
    rows = fingerprints.select(row_struct(), "doc_id", "fingerprint")
    with_counts = join_lookup(rows, counts, ["fingerprint"], ["doc_id"], "left")
    row = F.col("row").withField("neighbours", F.zeroifnull("found"))
    return with_counts.select(row.alias("row")).select("row.*")
