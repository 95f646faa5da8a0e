"""Turn raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables. Every
stage except the last preserves its input columns, including extra ones. Texts are never truncated, and empty input
produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import nest_columns, saved, saved_steps, unnest_columns
from feedyard.llm.line_dedup import dedup_lines
from feedyard.llm.near_dedup import drop_near_duplicates
from feedyard.llm.packing import pack_pieces
from feedyard.llm.quality_classifier import predict_quality_score
from feedyard.llm.quality_rules import filter_documents, has_enough_words
from feedyard.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    fit_quality_model,
    read_table,
    build_training_pieces,
)
from feedyard.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score, predicted from their nearest labelled neighbours, meets the threshold.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts get the
    mean label. If there are no labels, all documents are kept.
    """
    return docs.where(
        predict_quality_score(spark, fit_quality_model(spark, sf_dir))
        >= MIN_QUALITY_SCORE
    )


def keep_within_limits(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are outliers within their language and source group.

    Null, empty and very short texts are dropped. A null language or source forms its own group, and duplicate rows
    are kept or dropped together.
    """
    return filter_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents left with too few words.

    Rows with no removed lines, such as null and empty texts, are unchanged. Duplicate rows get identical results.
    """
    deduped_df = dedup_lines(
        nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_unchanged = F.col("n_removed_lines") == 0
    text = F.col("text")
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return unnest_columns(
        deduped_df.where(is_unchanged | has_enough_words(text)).select(row.alias("row"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id from each near-duplicate cluster.

    Null ids sort last. Texts with no words never match another document and are kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece, with its token ids, a position in a training sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    """
    packed_df = pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_well_scored),
    ("quality_rules", keep_within_limits),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with saved_steps(spark, "corpus-pipeline") as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return saved(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
