"""Encode and decode text with a SentencePiece vocabulary.

The model file provides the pieces, their scores and the normalisation rules; ``viterbi`` performs the segmentation.
Every segmentation has a boundary between two characters that are never adjacent within a piece, so the text is split
into spans at those boundaries. Spans are segmented independently and cached, so a worker processes each distinct span
only once.
"""

import io
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedyard.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    iter_chunk_bounds,
    sanitize_utf8,
)
from feedyard.llm.frames import make_text_udf
from feedyard.llm.shingles import characters
from feedyard.llm.tokenizing import WordCache
from feedyard.llm.viterbi import BpeViterbi, StreamingViterbi, UnigramViterbi
from feedyard.session import ship_package

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"

_SLICE_BYTES = 4 << 20
_MAX_IDS_PER_BATCH = 1 << 19
_PAIR_HASH_BITS = 22

# Protobuf field numbers that locate the model type, and the Viterbi class for each type. Unigram is the default.
_TRAINER_FIELD, _MODEL_TYPE_FIELD = 2, 3
_VITERBI_BY_MODEL_TYPE = {None: UnigramViterbi, 1: UnigramViterbi, 2: BpeViterbi}


class SentencePieceModel:
    """A unigram or BPE model without user-defined symbols, loaded on the driver and broadcast to the workers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._shared = spark.sparkContext.broadcast(_Codec(Path(path).read_bytes()))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids, without adding BOS or EOS tokens. Requires no shuffle.

        Null and empty texts return an empty array, and texts are never truncated. Out-of-vocabulary characters fall
        back to their UTF-8 bytes; if the model has no byte pieces, each run of them becomes a single unknown id. BPE
        ties go to the leftmost merge, and unigram ties go to the path with the longer last piece. The result does not
        depend on other rows or columns, and empty input returns no rows.
        """
        broadcast_codec = self._shared
        return make_text_udf(
            self._spark,
            lambda texts: broadcast_codec.value.encode(texts),
            "array<int>",
            _SLICE_BYTES,
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to the normalised text it encodes, with U+2581 replaced by a space.

        Null and empty arrays return an empty string. Control ids are skipped, null and out-of-range ids are treated as
        unknown, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        broadcast_codec = self._shared

        def decode(id_arrays: pa.Array) -> pa.Array:
            chunk_bounds = iter_chunk_bounds(
                _get_list_offsets(id_arrays), _MAX_IDS_PER_BATCH
            )
            return pa.concat_arrays(
                [
                    broadcast_codec.value.decode(id_arrays[start:stop])
                    for start, stop in chunk_bounds
                ]
            )

        ship_package(self._spark)
        return F.arrow_udf(decode, "string")(ids)


class _Codec:
    def __init__(self, model_proto: bytes):
        self._definition = model_proto
        self._search = _get_viterbi_class(model_proto)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        text_bytes = Ragged.of_bytes(normalised)
        is_span_start = text_bytes.values >> 6 != 0b10
        is_span_start[1:][is_span_start[1:].copy()] = ~self._joinable[
            _hash_code_point_pairs(characters(normalised).values)
        ]
        ids = self._cache.encode(text_bytes, is_span_start)
        if (is_unknown := ids.values == self._model.unk_id()).any():
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[ids.offsets] = False
            ids = ids.where(~(is_unknown & follows_unknown[:-1]))
        return Ragged(ids.values.view(np.int32), ids.offsets).to_lists()

    def decode(self, id_arrays: pa.Array) -> pa.Array:
        ids = id_arrays.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        pieces = Ragged.of_bytes(self._surfaces.take(valid_ids))
        texts = sanitize_utf8(
            Ragged(
                pieces.values, pieces.offsets[_get_list_offsets(id_arrays)]
            ).to_binary()
        )
        if not self._model.normalize("a").startswith(SPACE_SYMBOL):
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        model = self._model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        return {model.id_to_piece(piece_id): piece_id for piece_id in normal_ids}

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Hash-indexed mask of the character pairs that occur within a piece. A collision only makes a span longer."""
        pieces = characters(pa.array(list(self._piece_ids)))
        joinable = np.zeros(1 << _PAIR_HASH_BITS, bool)
        joinable[
            np.delete(_hash_code_point_pairs(pieces.values), pieces.offsets[1:-1] - 1)
        ] = True
        return joinable

    @cached_property
    def _cache(self) -> WordCache:
        model, piece_ids = self._model, self._piece_ids
        segmenter = self._search(
            {piece: model.get_score(piece_id) for piece, piece_id in piece_ids.items()}
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        has_byte_fallback = model.is_byte(byte_ids[0])

        def encode_span(span: str) -> list[int]:
            ids = []
            for piece in segmenter.segment(span):
                if piece in piece_ids:
                    ids.append(piece_ids[piece])
                else:
                    ids += (
                        [byte_ids[byte] for byte in piece.encode()]
                        if has_byte_fallback
                        else [model.unk_id()]
                    )
            return ids

        return WordCache(lambda spans: map(encode_span, spans))

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self._model

        def decode_piece(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(SPACE_SYMBOL, " ").encode()

        return pa.array(map(decode_piece, range(model.vocab_size())), pa.binary())


def _get_viterbi_class(model_proto: bytes) -> type[StreamingViterbi]:
    model_type = _read_protobuf_field(
        _read_protobuf_field(model_proto, _TRAINER_FIELD) or b"", _MODEL_TYPE_FIELD
    )
    if model_type not in _VITERBI_BY_MODEL_TYPE:
        raise ValueError(
            "only unigram and byte-pair models cut text into pieces by their scores"
        )
    return _VITERBI_BY_MODEL_TYPE[model_type]


def _read_protobuf_field(message: bytes, field_number: int) -> bytes | int | None:
    """Read a field from a serialised protobuf message. Needed because sentencepiece does not expose the model type."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        current_field, wire_type = divmod(read_varint(), 8)
        value = (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
        if current_field == field_number:
            return value
    return None


def _get_list_offsets(arrays: pa.Array) -> np.ndarray:
    return sizes_to_offsets(arrays.value_lengths().fill_null(0).to_numpy())


def _hash_code_point_pairs(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) * np.uint32(
        0x85EBCA6B
    ) >> np.uint32(32 - _PAIR_HASH_BITS)
