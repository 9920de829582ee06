"""Jobs that run the corpus operators with production settings on the tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.llm import (
    jaccard,
    language,
    line_dedup,
    mixing,
    packing,
    quality,
    search,
    templates,
    tokens,
    toxicity,
)
from roadrhythm.llm.tables import read_documents, read_pages, read_training_labels
from roadrhythm.llm.training import is_held_out

QUERY_SPACING = 50


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document, using a model fitted on the training split."""
    docs = read_documents(spark, input_dir)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        language.identify_language(model).alias("guess"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def documents_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    docs = read_documents(spark, input_dir).select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(docs, count_as="lines_dropped")


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize every document and pack its pieces into training sequences of 2,048 tokens."""
    docs = read_documents(spark, input_dir)
    return packing.pack_pieces(tokens.tokenize_pieces(docs, keep_ids=False))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = templates.extract_main_text(read_pages(spark, input_dir))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Query the corpus with the full text of every 50th document and return the top 10 hits for each.

    Query documents are also indexed, so each is normally its own top hit.
    """
    docs = read_documents(spark, input_dir)
    queries = docs.filter(F.col("doc_id") % QUERY_SPACING == 0)
    return search.search(
        search.build_index(docs), queries.selectExpr("doc_id AS query_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the near-duplicate class and match count of every document."""
    return jaccard.jaccard_join(read_documents(spark, input_dir))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the quality of every document, using a model fitted on the training split."""
    docs = read_documents(spark, input_dir)
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, input_dir, "quality")
    )
    return _predict_labels(docs, quality.quality_score(model), quality.THRESHOLD)


def source_mix_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a schedule that interleaves sources evenly and downsamples the dominant ones."""
    docs = read_documents(spark, input_dir)
    return mixing.schedule_blocks(docs, mixing.compute_tempered_weights(docs))


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the toxicity of every document, using a model fitted on the training split."""
    docs = read_documents(spark, input_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, input_dir, "toxic"))
    return _predict_labels(docs, toxicity.toxicity_score(model), toxicity.THRESHOLD)


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
