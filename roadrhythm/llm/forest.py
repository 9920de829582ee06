"""A MinHash LSH forest (Bawa, Condie and Ganesan 2005), stored as sorted labels.

In each tree, a set's label is a sequence of MinHash digits, so two sets with similarity s share a
d-digit prefix with probability s**d. Sorted labels form an implicit prefix trie: each node is a
contiguous range of labels, and a label's longest common prefix is with one of its two neighbours.

The search for each set starts at its leaves and shortens prefixes until it meets the target recall:

* A prefix longer than the set's longest match yields no candidates. If shortening within that
  range, which varies by tree, already meets the target, the search stops with no candidates. This
  keeps texts that share only a passage with thousands of others out of large candidate buckets.
* Otherwise, the search ascends all trees synchronously to the depth that meets the target on its
  own. The other sets under those nodes are the candidates.

The false-negative budget is split evenly between the two rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.arrays import Ragged, raw_bytes
from roadrhythm.llm.words import HASH_MULTIPLIER
from roadrhythm.operators.numerics import mix_hash64

# The first digit is 64 bits to avoid hash collisions between unrelated sets at any corpus size.
_ROOT_DTYPE = np.dtype("<u8")
_DIGIT_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LshForest:
    """LSH forest dimensions and the minimum recall for pairs with similarity at ``threshold``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if self.shortest_prefix < 1:
            raise ValueError(
                f"{self.trees} trees are too few for a recall of {self.recall}"
            )

    @property
    def label_bytes(self) -> int:
        """The size of one tree's label in bytes."""
        return _ROOT_DTYPE.itemsize + (self.depth - 1) * _DIGIT_DTYPE.itemsize

    @property
    def shortest_prefix(self) -> int:
        """The prefix length at which a synchronous ascent of all trees meets the target recall."""
        depth = self.depth
        while (1 - self.threshold**depth) ** self.trees > (1 - self.recall) / 2:
            depth -= 1
        return depth

    @property
    def least_matched(self) -> int:
        """The total longest-match length below which a set can be pruned at the target recall.

        In each tree, the prefix shared with a similar set is no longer than the longest match.
        These prefix lengths are independent geometric random variables, and the probability that
        their sum falls below this cutoff is within the false-negative budget.
        """
        tree_pmf = -np.diff(self.threshold ** np.arange(self.depth + 1), append=0)
        forest_pmf = np.polynomial.polynomial.polypow(
            tree_pmf, self.trees, maxpower=None
        )
        return int(
            np.searchsorted(forest_pmf.cumsum(), (1 - self.recall) / 2, side="right")
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return each set's concatenated labels as a row of bytes. Empty sets get all zeros."""
        is_nonempty = sets.sizes > 0
        starts = sets.offsets[:-1][is_nonempty]
        seeds = (
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64) * HASH_MULTIPLIER
        )
        multipliers = (mix_hash64(seeds) | 1).reshape(self.trees, self.depth)

        def minhash(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
            min_hashes = np.empty((factors.size, len(starts)), values.dtype)
            permuted = np.empty_like(values)
            for row, factor in zip(
                min_hashes, factors.astype(values.dtype).flat, strict=True
            ):
                np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), starts, out=row
                )
            return mix_hash64(min_hashes.T.astype(np.uint64, order="C")).reshape(
                -1, *factors.shape
            )

        roots = minhash(sets.values, multipliers[:, :1]).astype(_ROOT_DTYPE)
        digits = minhash(
            (sets.values >> 32).astype(np.uint32), multipliers[:, 1:]
        ).astype(_DIGIT_DTYPE)
        labels = np.zeros((len(sets), self.trees, self.label_bytes), np.uint8)
        labels[is_nonempty] = np.concatenate(
            [roots.view(np.uint8), digits.view(np.uint8)], axis=2
        )
        return labels.reshape(len(sets), -1)

    def candidate_branches(self, signatures_df: DataFrame) -> DataFrame:
        """Return the candidate ``branches`` for each ``node`` whose ``signature`` has candidates.

        A branch is the hash of a trie node. Labels are range-partitioned, so a large trie node is
        spread across tasks like any other key range, avoiding skew.
        """
        labels = [
            F.substring("signature", tree * self.label_bytes + 1, self.label_bytes)
            for tree in range(self.trees)
        ]
        # Each tree hashes its roots independently, so all trees can share one sorted table.
        leaves = signatures_df.select(F.explode(F.array(labels)).alias("label"), "node")
        sorted_df = leaves.repartitionByRange("label", "node").sortWithinPartitions(
            "label"
        )
        matches = sorted_df.mapInArrow(
            self._longest_matches, "node long, matched long, branch long"
        )
        matches_by_node = matches.groupBy("node").agg(
            F.sum("matched").alias("matched"),
            F.collect_list("branch").alias("branches"),
        )
        has_candidates = (F.col("matched") >= self.least_matched) & (
            F.size("branches") > 0
        )
        return matches_by_node.filter(has_candidates).drop("matched")

    def _longest_matches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each label's longest common prefix with its neighbours, and its branch hash.

        A label at a batch boundary has an unseen neighbour, so it is treated as a full match.
        """
        for batch in batches:
            labels = raw_bytes(batch["label"]).values.reshape(-1, self.label_bytes)
            roots, suffixes = np.hsplit(labels, [_ROOT_DTYPE.itemsize])
            digits = np.hstack([roots.view(_ROOT_DTYPE), suffixes.view(_DIGIT_DTYPE)])
            prefix_lens = np.logical_and.accumulate(
                digits[1:] == digits[:-1], axis=1
            ).sum(axis=1)
            prefix_lens = np.pad(prefix_lens, 1, constant_values=self.depth)
            match_lens = np.maximum(prefix_lens[:-1], prefix_lens[1:])
            branch = np.zeros(len(batch), np.uint64)
            for digit in digits.T[: self.shortest_prefix]:
                branch = branch * HASH_MULTIPLIER + digit
            branch = pa.array(
                branch.view(np.int64), mask=match_lens < self.shortest_prefix
            )
            result = pa.record_batch(
                {"node": batch["node"], "matched": match_lens, "branch": branch}
            )
            yield result.filter(match_lens > 0)
