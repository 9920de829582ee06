"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. All
stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.llm import jaccard, line_dedup, mixing, packing, tokens, toxicity
from roadrhythm.llm.tables import read_documents, read_training_labels
from roadrhythm.scratch import Workspace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Null and empty texts are scored like any other text and are retained.
    """
    labels = read_training_labels(spark, sf_dir, "toxic")
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(read_documents(spark, sf_dir), labels)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source and recompute ``n_chars``.

    All rows are retained, including those whose text is null or becomes empty.
    """
    cleaned_df = line_dedup.drop_boilerplate_lines(docs)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Repeated rows count as exact duplicates, as do all null and empty texts.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources to their target weights and interleave the result.

    Null sources are grouped as one source, and null text is treated as empty.
    """
    return mixing.mix_sources(docs, mixing.compute_tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences. Null text yields one end token.

    Each piece retains its token ``ids``, which `packing.assemble_sequences` turns into sequences.
    """
    return packing.pack_with_ids(tokens.tokenize_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
