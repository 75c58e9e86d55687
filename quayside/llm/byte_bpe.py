"""Byte-level BPE through a sentencepiece model made from a rank file.

The vocabulary's byte strings become pieces of printable letters, one letter a
byte, scored by their negative rank, so that sentencepiece merges in rank
order. Nothing is normalised. Texts are first split into pre-tokens, which are
encoded one by one; decoding maps the pieces' letters back to bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.hashing import slices
from quayside.llm.tables import id_and_text, read_table
from quayside.llm.tokens import WordEncoder, byte_letters, tokenizer_path

#: How the rank files' texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 and rank on each line) by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def to_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(byte_letters())


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the tokens' ranks."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=to_letters(token), score=-float(rank), type=pb.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size = pb.TrainerSpec.BPE, len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(tokens), -1, -1, -1
    rules = model.normalizer_spec
    rules.name, rules.precompiled_charsmap = "identity", b""
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


@cache
def byte_bpe(path: str) -> WordEncoder:
    """Encoder for a rank file."""
    import regex
    import sentencepiece

    tokens = read_ranks(path)
    whole = {token: rank for rank, token in enumerate(tokens)}
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    split = regex.compile(PATTERN).findall

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        for part in split(text):
            data = part.encode("utf-8")
            rank = whole.get(data)
            ids += model.encode(to_letters(data)) if rank is None else (rank,)
        return ids

    return WordEncoder(encode, spaces=True)


def decode(ids: list[int], path: str) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(read_ranks(path).__getitem__, ids))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode each text and decode it again. Returns doc_id, ids (binary,
    4-byte little-endian ids) and decoded (binary). A null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(path)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, bounds = encoder.encode(batch.column("text"))
            own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([x.astype("<u4").tobytes() for x in own], pa.binary()),
                    pa.array([decode(x.tolist(), path) for x in own], pa.binary()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids binary, decoded binary")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all `documents`, and digests of their ids and of the
    texts decoded from them."""
    path = tokenizer_path(None, "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, folder, "documents"), path).selectExpr(
        "doc_id",
        "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
