"""Exact BM25 top-k search over a sharded inverted index.

Each corpus partition is indexed locally, so texts and postings are never shuffled. Shards are
searched independently using corpus-wide statistics, which makes their scores comparable and the
merged result exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadrhythm.llm.arrays import (
    Ragged,
    iter_bounded_slices,
    find_in_sorted,
    sizes_to_offsets,
    sorted_distinct,
    is_run_start,
    iter_text_slices,
)
from roadrhythm.llm.columns import sanitize_text
from roadrhythm.llm.wand import SCORE_UNIT, Block, Bm25, QueryBatch, ShardSearch
from roadrhythm.llm.words import hash_words
from roadrhythm.scratch import Workspace

BLOCK_DOCS = 256
MAX_BATCH_TERMS = 2_000_000

_BLOCK_POSTINGS = 1 << 20
# Documents are reordered within batches of this many bytes so that similar ones share a block.
_REORDER_BYTES = 16 << 20
_MERGE_FAN_IN = 1024
_BLOCK_SCHEMA = (
    "doc_ids binary, lengths array<int>, terms array<long>, holders array<int>,"
    " max_counts binary, postings binary, counts binary"
)
_RESULT_SCHEMA = "query_id long, rank int, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """Stored index ``blocks``, document frequencies (``holders`` in ``terms``) and corpus size."""

    blocks: DataFrame
    terms: DataFrame
    documents: int
    words: int


def build_index(docs: DataFrame) -> SearchIndex:
    """Build an inverted index of all words in ``docs`` (``doc_id``, ``text``).

    The index lasts for the lifetime of the application. Rows with a null id are dropped. Null or
    empty texts count as documents but never match. Duplicate rows are separate documents.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches):
            yield from build_index_blocks(batch["doc_id"].to_numpy(), batch["text"])

    workspace = Workspace(docs.sparkSession)
    blocks, metrics = workspace.save_and_measure(
        _select_texts(docs, "doc_id").mapInArrow(index_partition, _BLOCK_SCHEMA),
        documents=F.sum(F.size("lengths")),
        words=F.sum(
            F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, n: acc + n)
        ),
    )
    block_terms = blocks.select(
        F.inline(F.arrays_zip("terms", "holders")).alias("term", "holders")
    )
    terms = workspace.save(
        block_terms.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    return SearchIndex(blocks, terms, metrics["documents"] or 0, metrics["words"] or 0)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = Bm25.k1,
    b: float = Bm25.b,
    max_batch_terms: int = MAX_BATCH_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each row of ``queries`` (``query_id``, ``text``).

    The result has ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Query terms are
    weighted by their frequency in the query, and score ties go to the lower id. A document must
    share a term with the query to match, so null or empty queries return no hits. Queries with a
    null id are skipped, and duplicate queries each get their own results.

    Queries are broadcast in batches of at most ``max_batch_terms`` distinct terms (or a single
    query), and each batch scans the index once.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be at least 1, k1 not negative, and b between 0 and 1")
    spark = queries.sparkSession
    bm25 = Bm25(index.documents, max(index.words, 1) / max(index.documents, 1), k1, b)
    results_path = Workspace(spark).path
    with Workspace(spark) as workspace:
        parsed = workspace.save(_parse_queries(queries))
        for rows in _batch_queries(parsed.toLocalIterator(), max_batch_terms, k):
            query_ids = np.array([row.query_id for row in rows])
            batch = spark.sparkContext.broadcast(
                (query_ids, *_weight_queries(rows, index, bm25))
            )
            _search_shards(index.blocks, batch, bm25, k).write.mode("append").parquet(
                results_path
            )
            batch.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


def _select_texts(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(F.col(id_col).cast("long"), sanitize_text().alias("text")).dropna()


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `_REORDER_BYTES`."""
    parts, size = [], 0
    for part in (
        batch[span] for batch in batches for span in iter_text_slices(batch["text"])
    ):
        parts.append(part)
        if (size := size + part.nbytes) >= _REORDER_BYTES:
            yield pa.concat_batches(parts)
            parts, size = [], 0
    if parts:
        yield pa.concat_batches(parts)


def _term_counts(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's distinct term hashes in ascending order, and their frequencies."""
    hashes = (hash_words(texts[span]) for span in iter_text_slices(texts))
    term_freqs = [
        Ragged(batch.values.view(np.int64), batch.offsets).tally() for batch in hashes
    ]
    terms = Ragged.stack(*(distinct for distinct, _ in term_freqs))
    counts = np.concatenate([counts for _, counts in term_freqs], dtype=np.int32)
    return terms, Ragged(counts, terms.offsets)


def build_index_blocks(
    doc_ids: np.ndarray, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Build inverted index blocks for a batch of documents.

    Sorting by most frequent term and length groups similar documents, which tightens the block-max
    bounds. Blocks with long documents come first, since they tend to set high pruning thresholds.
    """
    terms, counts = _term_counts(texts)
    lengths = counts.sums()
    top_terms = [
        row[tf.argmax()] if len(tf) else 0
        for row, tf in zip(terms, counts, strict=True)
    ]
    order = np.lexsort((-lengths, top_terms))
    spans = iter_bounded_slices(terms.sizes[order], _BLOCK_POSTINGS, BLOCK_DOCS)
    blocks = [order[span] for span in spans]
    for indices in sorted(blocks, key=lambda indices: -lengths[indices].max()):
        doc_terms = terms.take(indices)
        term_order = np.argsort(doc_terms.values)
        sorted_terms = doc_terms.values[term_order]
        freqs = counts.take(indices).values[term_order]
        term_starts = np.flatnonzero(is_run_start(sorted_terms))
        yield pa.record_batch(
            {
                "doc_ids": [doc_ids[indices].tobytes()],
                "lengths": [lengths[indices]],
                "terms": [sorted_terms[term_starts]],
                "holders": [
                    np.diff(term_starts, append=len(sorted_terms)).astype(np.int32)
                ],
                "max_counts": [_pack_ints(np.maximum.reduceat(freqs, term_starts))],
                "postings": [_pack_ints(doc_terms.owners()[term_order])],
                "counts": [_pack_ints(freqs)],
            }
        )


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialize integers in the narrowest dtype that fits, prefixed by a one-byte item size."""
    dtype = np.min_scalar_type(values.max(initial=0))
    return bytes([dtype.itemsize]) + values.astype(dtype).tobytes()


def _unpack_ints(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    return np.frombuffer(data[1:], f"u{data[0]}")


def read_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Deserialize rows produced by `build_index_blocks` into blocks of NumPy arrays."""
    for row in batch.to_struct_array():
        yield Block(
            doc_ids=np.frombuffer(row["doc_ids"].as_py(), np.int64),
            lengths=row["lengths"].values.to_numpy(),
            terms=row["terms"].values.to_numpy(),
            max_counts=_unpack_ints(row["max_counts"]),
            postings=Ragged(
                _unpack_ints(row["postings"]),
                sizes_to_offsets(row["holders"].values.to_numpy()),
            ),
            counts=_unpack_ints(row["counts"]),
        )


def _parse_queries(queries: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = _term_counts(batch["text"])
            terms, counts = ([row.tobytes() for row in rows] for rows in parsed)
            yield pa.record_batch(
                {"query_id": batch["query_id"], "terms": terms, "counts": counts}
            )

    schema = "query_id long, terms binary, counts binary"
    return _select_texts(queries, "query_id").mapInArrow(parse, schema)


def _batch_queries(
    queries: Iterator[Row], max_terms: int, k: int
) -> Iterator[list[Row]]:
    """Batch queries within a ``max_terms`` budget. Each costs its term count plus ``k`` hits."""
    batch, remaining = [], max_terms
    for query in queries:
        cost = len(query.terms) // np.int64().itemsize + k
        if batch and cost > remaining:
            yield batch
            batch, remaining = [], max_terms
        batch.append(query)
        remaining -= cost
    if batch:
        yield batch


def _weight_queries(rows: list[Row], index: SearchIndex, bm25: Bm25) -> QueryBatch:
    """Build a `QueryBatch` from parsed queries, with the corpus-wide IDF of each term."""
    terms = [np.frombuffer(row.terms, np.int64) for row in rows]
    query_terms = pa.table({"term": sorted_distinct(np.concatenate(terms))})
    query_terms = F.broadcast(index.terms.sparkSession.createDataFrame(query_terms))
    term_stats = (
        index.terms.join(query_terms, "term", "left_semi").toArrow().sort_by("term")
    )
    vocabulary = term_stats["term"].to_numpy()
    term_ids = find_in_sorted(vocabulary, np.concatenate(terms))
    matched = np.flatnonzero(term_ids >= 0)
    return QueryBatch(
        offsets=np.searchsorted(matched, sizes_to_offsets([len(row) for row in terms])),
        terms=term_ids[matched].astype(np.int32),
        counts=np.frombuffer(b"".join(row.counts for row in rows), np.int32)[matched],
        vocabulary=vocabulary,
        idf=bm25.idf(term_stats["holders"].to_numpy()),
    )


def _search_shards(
    blocks: DataFrame, query_batch: Broadcast, bm25: Bm25, k: int
) -> DataFrame:
    """Search each index partition as a shard, then merge the top-k lists by tree aggregation."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, *query_fields = query_batch.value
        shard = ShardSearch(QueryBatch(*query_fields), bm25, k)
        for batch in batches:
            for block in read_blocks(batch):
                shard.visit(block)
        is_hit = shard.scores > 0
        hits = pa.StructArray.from_arrays(
            [-shard.scores[is_hit], shard.doc_ids[is_hit]], ["minus_score", "doc_id"]
        )
        hit_lists = pa.ListArray.from_arrays(sizes_to_offsets(is_hit.sum(axis=1)), hits)
        results = {
            "place": np.arange(len(query_ids)),
            "query_id": query_ids,
            "hits": hit_lists,
        }
        yield pa.record_batch(results).filter(is_hit[:, 0])

    schema = (
        "place long, query_id long, hits array<struct<minus_score double, doc_id long>>"
    )
    merged = blocks.mapInArrow(search_shard, schema).withColumn(
        "shard", F.spark_partition_id()
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    merged = merged.groupBy(
        "place", "query_id", F.expr(f"shard DIV {_MERGE_FAN_IN}")
    ).agg(top_k)
    merged = merged.groupBy("place", "query_id").agg(top_k)
    return merged.select("query_id", F.posexplode("hits").alias("above", "hit")).select(
        "query_id",
        (F.col("above") + 1).alias("rank"),
        "hit.doc_id",
        (F.col("hit.minus_score") * -SCORE_UNIT).alias("score"),
    )
