"""Token counts through a cache that is keyed by content and tokenizer version.

Texts are looked up by the digest of their content. Each text that the cache
lacks is encoded once, however many rows hold it, and its count is appended.
The cache is a Parquet table, partitioned by the digest of the tokenizer's
file: another version of a tokenizer never sees counts of the first. If two
runs append the same text, both rows hold the same count and one is read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.columns import whole_text
from tradescope.sources.dataset import fresh_folder

COUNTS = "digest binary, n_tokens long"
CACHE = "tokenizer string, " + COUNTS
SLICE_CHARS = 2_000_000


@cache
def _counter(content: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, loaded once per worker."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of bounded length, so that their tokens fit in memory."""
    held, chars = [], 0
    for text in texts:
        held.append(text.as_py())
        chars += len(held[-1])
        if chars > SLICE_CHARS:
            yield held
            held, chars = [], 0
    yield held


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text") -> DataFrame:
    """Add n_tokens to every row; null counts as an empty text, which has no tokens.

    `tokenizer_path` names a .model or .json file that the driver can read;
    its content is sent to the tasks. Counts that the cache lacks are computed
    and appended when this function is called. Special tokens are not added,
    and texts are neither cut nor padded.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    kind = os.path.splitext(tokenizer_path)[1]
    version = hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value, kind)
        for batch in batches:
            counts = [n for texts in _slices(batch.column("_text")) for n in count(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("_digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    digest = F.unhex(F.sha2(whole_text(text_col).cast("binary"), 256))
    known = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    distinct = docs.select(digest.alias("_digest"), whole_text(text_col).alias("_text")).dropDuplicates(["_digest"])
    misses = distinct.join(known, F.col("_digest") == F.col("digest"), "left_anti")
    counted = misses.mapInArrow(encode, COUNTS).withColumn("tokenizer", F.lit(version))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    stored = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = stored.groupBy("digest").agg(F.max("n_tokens").alias("_n"))
    keyed = docs.drop("n_tokens").withColumn("_digest", digest)
    joined = keyed.join(counts, F.col("_digest") == F.col("digest"), "left")
    return joined.withColumn("n_tokens", F.col("_n")).drop("_digest", "digest", "_n")


def document_tokens(
    spark: SparkSession, folder: str, tokenizer: str = "piece_bpe_32k.model", limit: int = 4096
) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether the tokens exceed the limit.

    The tokenizer's file lies in the folder that TOKENIZER_DIR names. Each
    call starts with an empty cache.
    """
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    sized = docs.select("doc_id", F.octet_length(whole_text("text")).cast("long").alias("n_bytes"), "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    counted = count_tokens(sized, path, fresh_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
