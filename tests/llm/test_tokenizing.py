"""Tests that per-word encoding matches full-text tokenization and that token files round-trip."""

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedyard.llm.arrays import Ragged, sanitize_utf8
from feedyard.llm.queries import (
    PACKING_VOCABULARY,
    TOKEN_FILE_VOCABULARY,
    flat_token_files,
)
from feedyard.llm.token_files import TokenFilePart, read_token_files, write_token_files
from feedyard.llm.tokenizing import DocumentEncoder, WordCache, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    create_texts_df,
    unpacked,
    with_conflicting_columns,
)
from tests.support import sort_records, read_feed_records, rows, sample_dir

FRAGMENTS = [
    *"aZs1é梦'.,<|> \n\t\r\x1c\x85\xa0\u2003\u3000\u0301—",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY])
@pytest.mark.parametrize("escape", [False, True])
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, escape):
    rng = random.Random(0)
    encoder = DocumentEncoder(get_tokenizer_path(vocabulary), 1, escape_special=escape)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(6000)
    ]
    for texts in ([""], EDGE_CASE_TEXTS, fuzzed_texts[:3000], fuzzed_texts):
        actual = encoder.encode(sanitize_utf8(pa.array(texts)))
        assert actual.to_lists().to_pylist() == reference_token_ids(
            vocabulary, texts, escape
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(PACKING_VOCABULARY)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    actual = DocumentEncoder(str(tmp_path / "other.json"), 1).encode(
        pa.array(["one, two."])
    )
    assert actual.values.tolist() == [
        *Tokenizer.from_str(json.dumps(config)).encode("one, two.").ids,
        1,
    ]


@pytest.mark.parametrize(
    ("limit", "expected"), [(1000, ["a", "b", "c"]), (0, ["a", "b", "b", "c"])]
)
def test_word_cache_evicts_only_when_over_limit(limit, expected):
    cache_misses = []
    cache = WordCache(
        lambda words: [cache_misses.append(word) or [ord(word)] for word in words],
        limit,
    )
    for text in ("abab", "bc"):
        ids = cache.encode(Ragged.of_bytes(pa.array([text])), np.ones(len(text), bool))
        assert ids.values.tolist() == list(text.encode())
    assert cache_misses == expected


def test_flat_token_files_query_round_trips_all_documents_in_order(spark):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_feed_records(sample_dir("sf0.001"), "documents")
    )
    encoded_docs = reference_token_ids(
        TOKEN_FILE_VOCABULARY, [text for _, text in docs]
    )
    start_offsets = accumulate(map(len, encoded_docs[:-1]), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), start, ids in zip(
            docs, start_offsets, encoded_docs, strict=True
        )
    ]
    assert rows(flat_token_files(spark, sample_dir("sf0.001"))) == sort_records(
        expected
    )


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_part_files_concatenate_into_flat_token_array(
    spark, tmp_path, set_conf, end_id, dtype
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    long_text = random_text(random.Random(1), 50_000)
    docs = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS * 3),
        (2**62, long_text),
    ]
    output_dir = tmp_path / "token files"
    encoder = DocumentEncoder(get_tokenizer_path(PACKING_VOCABULARY), end_id)
    write_token_files(
        with_conflicting_columns(create_texts_df(spark, docs[::-1])),
        encoder,
        str(output_dir),
    )
    # Simulate a partial file left behind by a lost executor.
    (output_dir / "part-000000-lost.tokens").write_bytes(b"half")

    encoded_docs = [
        [*ids[:-1], end_id]
        for ids in reference_token_ids(PACKING_VOCABULARY, [text for _, text in docs])
    ]
    manifest = (
        spark.read.parquet(str(output_dir / "manifest"))
        .orderBy("part")
        .toArrow()
        .to_pylist()
    )
    flat_tokens = np.concatenate(
        [
            np.memmap(output_dir / f"{entry['name']}.tokens", dtype, "r")
            for entry in manifest
        ]
    )
    assert len(manifest) > 3 and flat_tokens.tolist() == [
        token for ids in encoded_docs for token in ids
    ]
    assert all(
        TokenFilePart(f"file:{output_dir}", entry)[0].tolist()
        == encoded_docs[entry["document_base"]]
        for entry in manifest
    )

    start_offsets = accumulate(map(len, encoded_docs[:-1]), initial=0)
    expected = [
        (doc_id, start, ids)
        for (doc_id, _), start, ids in zip(
            docs, start_offsets, encoded_docs, strict=True
        )
    ]
    actual = rows(
        read_token_files(spark, str(output_dir)), "doc_id", "start", "token_ids"
    )
    assert sort_records(
        (doc_id, start, unpacked(ids)) for doc_id, start, ids in actual
    ) == sort_records(expected)

    with pytest.raises(OSError, match="size"):
        TokenFilePart(f"file:{output_dir}", manifest[0] | {"tokens": 10**6})


def test_write_order_is_deterministic_for_duplicate_doc_ids(spark, tmp_path):
    texts = [f"text {n}" for n in range(12)]
    encoder = DocumentEncoder(get_tokenizer_path(PACKING_VOCABULARY), 1)
    sorted_by_hash = sorted(
        rows(
            create_texts_df(spark, enumerate(texts)).selectExpr(
                "xxhash64(text)", "text"
            )
        )
    )
    for name, input_texts in {"forwards": texts, "backwards": texts[::-1]}.items():
        write_token_files(
            create_texts_df(spark, [(7, text) for text in input_texts]),
            encoder,
            str(tmp_path / name),
        )
        actual = sorted(
            rows(read_token_files(spark, str(tmp_path / name)), "start", "token_ids")
        )
        assert [unpacked(ids) for _, ids in actual] == reference_token_ids(
            PACKING_VOCABULARY, [text for _, text in sorted_by_hash]
        )


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    encoder = DocumentEncoder(get_tokenizer_path(PACKING_VOCABULARY), 1)
    write_token_files(create_texts_df(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(create_texts_df(spark, [(1, "late")]), encoder, str(tmp_path))
