"""Byte-level BPE token ids of texts, and back, by a tiktoken rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files: merges never cross its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in parts of about this many characters; texts encoded at a time.
PART_CHARS, SLICE_TEXTS = 1 << 16, 256

# No match of the pattern holds a space behind another character, so a text
# may be cut there and both sides split as they would together.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# The pattern takes white space in one piece but for the last character before
# a word. Where that is very long, the pattern's search would give up on it.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PART_CHARS)


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def split_long_text(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Parts of the text, cut only where no token can span the cut."""
    start = 0
    while len(text) - start > part_chars and (cut := _SAFE_CUT.search(text, start + part_chars)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_parts(rank_file: str, text: str) -> Iterator[np.ndarray]:
    """The token ids of a text, a part of a long text at a time."""
    encoding = load_encoding(rank_file)
    if len(text) <= PART_CHARS:
        yield encoding.encode_to_numpy(text, disallowed_special=())
        return
    start = 0
    for space in _LONG_SPACE.finditer(text):
        for part in split_long_text(text[start : space.start()]):
            yield encoding.encode_to_numpy(part, disallowed_special=())
        start = space.end() - (space.end() < len(text))
        yield load_encoding(rank_file, "(?s).+").encode_to_numpy(text[space.start() : start], disallowed_special=())
    for part in split_long_text(text[start:]):
        yield encoding.encode_to_numpy(part, disallowed_special=())


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Rows (doc_id, ids): the token ids of each whole text, without special
    tokens. A null or empty text has no ids; every input row, repeated ones
    included, gives one row, and other columns are left out."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(first, SLICE_TEXTS)
                ids = [np.concatenate(list(encode_parts(rank_file, text or ""))) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Rows (doc_id, ids, decoded) with the bytes that each list of ids
    stands for. The bytes are not forced into UTF-8, since a list may end
    inside a character; null lists give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(first, SLICE_TEXTS)
                texts = [encoding.decode_bytes(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def digest_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256): the digests of each
    text's token ids, written in decimal with single spaces, and of the bytes
    that they decode to. Ids are digested part by part and never kept, so a
    text of any length takes little memory. A null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, ids_digest, decoded = 0, hashlib.sha256(), hashlib.sha256()
                for part in encode_parts(rank_file, text.as_py() or ""):
                    ids = part.tolist()
                    ids_digest.update(((" " if n and ids else "") + " ".join(map(str, ids))).encode())
                    decoded.update(encoding.decode_bytes(ids))
                    n += len(ids)
                rows.append((n, ids_digest.hexdigest(), decoded.hexdigest()))
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.int64(), pa.string(), pa.string())
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(digest, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document,
    to compare tokenisations between releases without storing the ids."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digest_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), rank_file)
