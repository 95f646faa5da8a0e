"""Small test corpora and reference implementations of the operators."""

import random
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedyard.catalog import get_equivalent_sql
from feedyard.llm.tokenizing import get_tokenizer_path
from feedyard.sources.feeds import feed_path
from tests.support import sort_records, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two  spaces\n\n\nand\u00a0 \u00a0  wide\u2003spaces \u0085 x\x1c y \n z\r\n",
    "it's WE'LL they've, 'tis!'s ...done.\n'd",
    "e\u0301 \u0301a ΟΔΟΣ İ ß 梦 😀 \U00010348 a<\u0338",
    "<|endoftext|> a<|startoftext|>b <s> \x00",
    "3.14 1,000 x2 A.B",
    "x" * 3000,
]

# Column names that the operators use internally, plus some that need special handling in Spark.
INTERNAL_COLUMN_NAMES = (
    "row node document component group weight point tie draw size piece rank tokens counts norm kept lines removed "
    "place label axis cut hash_range n_words base_failed _total a.b"
).split()


def create_texts_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_similar_pairs(sets_by_id: dict, threshold_percent: int) -> list[tuple]:
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            sets_by_id.items(), 2
        )
        if left_set
        and 100 * (overlap := len(left_set & right_set))
        >= threshold_percent * (len(left_set) + len(right_set) - overlap)
    ]


def make_shingles(tokens: Sequence, shingle_size: int) -> set:
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None], escape_special: bool = False
) -> list[list[int]]:
    """Encode each whole text with the ``tokenizers`` library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = escape_special
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def unpacked(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def query_duckdb_rows(query: Callable, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{feed_path(data_dir, table)}')"
        )
        return sort_records(connection.execute(get_equivalent_sql(query)).fetchall())
