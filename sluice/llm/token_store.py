"""Token ids stored compressed, with access to single documents.

A store is a folder with two Parquet tables.  ``dictionary`` has one row: a
zstandard dictionary trained on id arrays of the corpus, and its hash.
``blocks`` has rows of some megabytes: the ids of consecutive documents,
each compressed on its own with that dictionary, the hash of the dictionary,
and the index of ids and byte offsets.  A short document is read by taking
its few bytes out of one block.  Spark's writer commits the files, so the
store can lie on any file system that Spark writes to.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder
from ..sources.tables import read_table
from .common import quoted, slices, without
from .packing import default_tokenizer
from .tokens import load_encoder

END_ID = 2

#: The dictionary is trained on so many documents of at most so many characters.
SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def train_dictionary(docs: DataFrame, encoder, key: str = "doc_id", text: str = "text",
                     end_id: int = END_ID) -> bytes:
    """A zstandard dictionary for id arrays, from a bounded sample spread by hash.

    Too few or too small documents give an empty dictionary.
    """
    sample = (docs.where(F.length(quoted(text)).between(1, SAMPLE_CHARS))
              .select(F.xxhash64(quoted(key), F.lit("dictionary")).alias("place"), quoted(text).alias("text"))
              .orderBy("place", "text").limit(SAMPLE_DOCUMENTS))

    def train(batches):
        import zstandard
        texts = [t for batch in batches for t in batch.column("text").to_pylist()]
        ids, begins = encoder()(texts, end_id)
        samples = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins, begins[1:])]
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # zstandard's own rule of what is too little
            trained = b""
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], names=["dictionary"])

    rows = sample.coalesce(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0]["dictionary"]) if rows else b""


def _dictionary(content: bytes):
    import zstandard
    return {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}


def write_store(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text",
                end_id: int = END_ID) -> None:
    """Encode whole texts and store them in ascending ``key`` order, nulls first.

    A null text counts as an empty one and has only its end id.  Rows with
    equal keys are all stored, ordered by text.
    """
    spark = docs.sparkSession
    encoder = load_encoder(spark, tokenizer)
    content = train_dictionary(docs, encoder, key, text, end_id)
    digest = hashlib.sha256(content).hexdigest()
    spark.range(1).select(F.lit(digest).alias("hash"), F.lit(bytearray(content)).alias("dictionary")) \
        .write.parquet(f"{path}/dictionary")
    kind = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
        T.StructField("dictionary_hash", T.StringType()), T.StructField("n_ids", T.LongType()),
        T.StructField("keys", T.ArrayType(kind)), T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("offsets", T.ArrayType(T.LongType())), T.StructField("data", T.BinaryType())])
    shared = spark.sparkContext.broadcast(content)

    def write(batches):
        import zstandard
        from pyspark import TaskContext
        part, encode = TaskContext.get().partitionId(), encoder()
        compress = zstandard.ZstdCompressor(level=LEVEL, **_dictionary(shared.value)).compress
        for block, own in enumerate(slices(batches, "text")):
            ids, begins = encode(own.column("text").to_pylist(), end_id)
            raw = memoryview(ids.astype("<u4")).cast("B")
            packed = [compress(raw[4 * a:4 * b]) for a, b in zip(begins, begins[1:])]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in packed])])
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([digest]),
                 pa.array([len(ids)], pa.int64()), one(own.column("key")), one(pa.array(np.diff(begins), pa.int64())),
                 one(pa.array(offsets, pa.int64())), pa.array([b"".join(packed)], pa.binary())], names=schema.names)

    ordered = (docs.select(quoted(key).alias("key"), quoted(text).cast("string").alias("text"))
               .repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"), "text"))
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/blocks")


def read_store(spark: SparkSession, path: str, key: str = "doc_id", only: list | None = None) -> DataFrame:
    """Documents of a store: ``key``, ``n_tokens`` and ``ids``, with ``part``, ``block`` and ``in_block``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  ``in_block`` counts
    the ids before the document in its block; see :func:`with_starts`.  With
    ``only``, a list of keys, nothing but these documents is decompressed.
    """
    found = spark.read.parquet(f"{path}/dictionary").first()
    content, digest = bytes(found["dictionary"]), found["hash"]
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(f"the dictionary in {path} is damaged")
    blocks = spark.read.parquet(f"{path}/blocks")
    if only is not None:
        blocks = blocks.where(F.arrays_overlap("keys", F.array(*[F.lit(k) for k in only])))
    kind = blocks.schema["keys"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
                           T.StructField(key, kind), T.StructField("in_block", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    shared = spark.sparkContext.broadcast(content)
    wanted = None if only is None else set(only)

    def read(batches):
        import zstandard
        expand = zstandard.ZstdDecompressor(**_dictionary(shared.value)).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, hashed, _, keys, counts, offsets, data = (c[row] for c in batch.columns)
                if hashed.as_py() != digest:
                    raise ValueError("a block was written with another dictionary")
                counts, offsets = counts.values.to_numpy(), offsets.values.to_numpy()
                data = memoryview(data.as_buffer())
                starts = np.cumsum(counts) - counts
                rows = np.arange(len(counts)) if wanted is None else np.flatnonzero(
                    [k in wanted for k in keys.values.to_pylist()])
                for some in np.array_split(rows, max(1, int(counts[rows].sum()) >> 20)):
                    if len(some):
                        ids = [expand(data[offsets[i]:offsets[i + 1]]) for i in some]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), part.as_py(), np.int32)),
                             pa.array(np.full(len(some), block.as_py(), np.int32)), keys.values.take(pa.array(some)),
                             pa.array(starts[some]), pa.array(counts[some]), pa.array(ids, pa.binary())],
                            names=schema.names)

    return blocks.mapInArrow(read, schema)


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Replace the place in a block by ``start``, the ids of all documents before this one.

    Select what is needed of ``ids`` first: the rows are joined with a table
    of one row for each block, which Spark broadcasts only while it is small.
    """
    blocks = documents.sparkSession.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    past = lambda column, window: F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row for each file, then one for each block within its file
    parts = sizes.select("part", past("n", Window.orderBy("part")).alias("part_start"))
    starts = (blocks.select("part", "block", past("n_ids", Window.partitionBy("part").orderBy("block")).alias("in_part"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("block_start")))
    return (documents.join(starts, ["part", "block"])
            .select(*without(documents, "part", "block", "in_block", "start"),
                    (F.col("block_start") + F.col("in_block")).alias("start")))


def stored_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store the token ids of all documents and list what the files give back."""
    path = run_folder(spark, "token-store")
    write_store(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer("word_bpe_49k.json"), path)
    found = read_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(found, path).select("doc_id", "start", "n_tokens", "ids_crc32")
