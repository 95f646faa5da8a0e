"""Run each corpus operator with production settings on a directory containing one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.chats import (
    messages_to_events,
    reduce_events_to_messages,
    render_conversations,
)
from feedyard.llm.collocations import mine_collocations, get_top_collocations
from feedyard.llm.embedding_dedup import find_near_duplicate_vectors
from feedyard.llm.hard_negatives import mine_hard_negatives
from feedyard.llm.html_text import extract_main_text
from feedyard.llm.line_dedup import dedup_lines
from feedyard.llm.near_dedup import find_near_duplicates
from feedyard.llm.packing import tokenize_and_split, pack_pieces
from feedyard.llm.quality_classifier import (
    KnnQualityModel,
    fit_knn_model,
    predict_quality_score,
)
from feedyard.llm.quality_rules import evaluate_quality_rules
from feedyard.llm.sentence_pieces import SentencePieceModel
from feedyard.llm.sharding import ShardingSpec, assign_shards
from feedyard.llm.token_files import read_token_files, write_token_files
from feedyard.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from feedyard.session import new_scratch_path
from feedyard.sources.feeds import feed_path

NUM_SHARDS = 24
ID_BYTES = 8
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
MIN_QUALITY_SCORE = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
PHRASES_PER_LANGUAGE = 2000
IDS_PER_ANCHOR = 100

# Vocabulary file names, relative to TOKENIZER_DIR.
PACKING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def is_anchor() -> Column:
    """Return whether an embedding is an anchor for hard negative mining."""
    return F.col("vec_id") % IDS_PER_ANCHOR == 0


def fit_quality_model(spark: SparkSession, data_dir: str) -> KnnQualityModel:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_knn_model(read_table(spark, data_dir, "documents"), labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise and split documents into pieces for packing, adding a checksum of each piece's token ids."""
    encoder = DocumentEncoder(get_tokenizer_path(PACKING_VOCABULARY), EOS_TOKEN_ID)
    return tokenize_and_split(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shards balanced by bytes and clustered by language, source and length.

    A null text gets the size and checksum of an empty string. Texts are never split across shards. Duplicate texts get
    no special handling, so they may be assigned to different shards.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + ID_BYTES).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", size, checksum
    )
    spec = ShardingSpec(
        F.col("size"), ["lang", "source", F.log("size")], ["doc_id", "text_crc32"]
    )
    sharded = assign_shards(docs, spec, shards=NUM_SHARDS)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it meets the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    evaluated = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", violations)


def cutting_stock_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed training sequences, with a checksum instead of its token ids."""
    packed = pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop(
            "token_ids"
        ),
        SEQUENCE_TOKENS,
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def neighbour_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold."""
    score = predict_quality_score(spark, fit_quality_model(spark, data_dir)).alias(
        "score"
    )
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quantised_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def flat_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and return each document's location and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    encoder = DocumentEncoder(get_tokenizer_path(TOKEN_FILE_VOCABULARY), EOS_TOKEN_ID)
    write_token_files(read_table(spark, data_dir, "documents"), encoder, output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def streaming_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = SentencePieceModel(spark, get_tokenizer_path(PIECE_VOCABULARY))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", model.encode("text").alias("ids")
    )
    round_trip = model.decode("ids") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def line_block_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def bit_minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def suffix_tree_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked collocations of two to four words per language, with the counts used to score them."""
    return get_top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")),
        PHRASES_PER_LANGUAGE,
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with a loss mask over the assistant's messages."""
    return render_conversations(
        reduce_events_to_messages(
            messages_to_events(read_table(spark, data_dir, "conversations"))
        )
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top positives for every hundredth embedding, each with the hard negatives that score just below it."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())
