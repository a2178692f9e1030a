"""Token counts of documents without shuffling a single pre-token.

Every task cuts its texts at spaces where the tokenizer always begins a new
pre-token, and adds up known lengths.  Lengths of frequent chunks come with a
compact table that is sent to every executor once; the others are encoded when
they first occur and kept in a bounded cache of the worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A single space between two characters that are no white space under any definition.
CUT = re.compile(r"(?<=[^\s\x1c-\x1f\u200b\ufeff]) (?=[^\s\x1c-\x1f\u200b\ufeff])")
#: Chunks that a worker remembers besides the frequent ones, and the longest of them.
CACHED_CHUNKS = 400_000
CACHED_CHARS = 64

_counters: dict[int, ChunkLengths] = {}


class ChunkLengths(dict):
    """Tokens of each chunk that follows a space; encodes and remembers unknown ones."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for every core
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = frequent

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, chunk: str) -> int:
        n = self.encoded(" " + chunk)
        if len(chunk) <= CACHED_CHARS:
            if len(self) >= len(self.frequent) + CACHED_CHUNKS:
                self.clear()
                self.update(self.frequent)
            self[chunk] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        chunks = CUT.split(text)
        return self.encoded(chunks[0]) + sum(map(self.__getitem__, chunks[1:]))


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the chunks that the tokenizer's own vocabulary names.

    A byte-pair vocabulary lists what was frequent where it was learned, so this
    table needs no pass over the corpus, and its size is the vocabulary's.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size(with_added_tokens=False))])
    chunks = sorted({t[1:] for t in texts if len(t) > 1 and t[0] == " " and "\ufffd" not in t and not re.search(r"\s", t[1:])})
    encoded = tokenizer.encode_batch([" " + c for c in chunks], add_special_tokens=False)
    return {c: len(e.ids) for c, e in zip(chunks, encoded)}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count the tokens of every whole text as ``tokenizer_path`` gives them.

    The file is a byte-level byte-pair tokenizer of the ``tokenizers`` library,
    read where this is called.  Begin and end tokens aren't added; strings of
    special tokens inside a text count as the library takes them by default.
    Returns ``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per row of
    ``docs``; null and empty texts have 0 of both.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    if '"ByteLevel"' not in definition:
        raise ValueError(f"{tokenizer_path} is no byte-level tokenizer")
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))
    key = hash(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters.clear()
            _counters[key] = ChunkLengths(*shared.value)
        lengths = _counters[key]
        for batch in batches:
            counts = pa.array([lengths.count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts],
                                             ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_column).alias("id"),
                        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names,
    unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)
