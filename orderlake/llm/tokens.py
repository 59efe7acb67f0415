"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, white space.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECE = [
    StructField("piece", IntegerType()),
    StructField("start", LongType()),
    StructField("length", LongType()),
    StructField("ids_crc32", LongType()),
]
_BLANKS = 10_000  # so much white space in a row that the fast encoder may fail on it
_LONG_BLANKS = re.compile(rf"\s{{{_BLANKS}}}")
_FLUSH = 1 << 18  # ids that a task holds before it passes them on


def load_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from text to ids for the JSON ``definition`` of a tokenizer.

    Strings of special tokens in a text are ordinary text. Plain byte-level BPE
    is run by ``tiktoken``, which gives the same ids several times faster, but fails
    on very long white space; everything else by ``tokenizers``.
    """
    parts = json.loads(definition)
    model, split = parts["model"], parts.get("pre_tokenizer") or {}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    vocabulary = model["vocab"] if model.get("type") == "BPE" else {}
    plain = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not parts.get("normalizer")
        and all(vocabulary.get(a + b) == 256 + i for i, (a, b) in enumerate(merges))
    )
    if plain:
        import tiktoken

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in parts.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        exact = cache(lambda: _load_exact(definition))

        def encode(text: str) -> np.ndarray:
            if len(text) > _BLANKS and _LONG_BLANKS.search(text):
                return exact()(text)
            return encoding.encode_to_numpy(text, disallowed_special=())

        return encode
    return _load_exact(definition)


def _load_exact(definition: str) -> Callable[[str], np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut_pieces(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", limit: int = 1024, end: int = 2, with_ids: bool = False
) -> DataFrame:
    """Tokenize every row's whole text, add the id ``end`` and cut what exceeds ``limit`` ids.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids_crc32`` (of the little-endian unsigned
    32-bit ids) and, with ``with_ids``, those bytes as ``ids``. A longer document's first
    piece takes what does not fill a whole one. A null text is empty: its one
    piece holds ``end`` alone. ``tokenizer`` is the path of a JSON definition
    that the driver can read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([keyed.schema["doc_id"], *_PIECE, *([StructField("ids", BinaryType())] if with_ids else [])])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(definition.value)
        names = schema.names[1:]
        for batch in batches:
            owners, found, waiting = [], [], 0
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % limit + 1, len(ids) + 1, limit)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owners.append(row)
                    found.append((i, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].tobytes() if with_ids else None))
                waiting += len(ids)
                if waiting >= _FLUSH or row == batch.num_rows - 1:
                    columns = [pa.array(c, to_arrow_type(schema[n].dataType)) for n, c in zip(names, zip(*found))]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners)), *columns], schema.names)
                    owners, found, waiting = [], [], 0

    return keyed.mapInArrow(pieces, schema)
