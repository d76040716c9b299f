"""Documents as files of token ids, for training jobs that read ids in order.

Documents are put in ascending order of their ids, encoded, and written in
blocks of about a million token ids, each compressed on its own by
``id_coder``. A block holds whole documents, carries a checksum and needs no
other block to be read. Blocks are rows of Parquet files, so Spark commits a
file only when it is complete and any store that Spark reaches can hold it:

* ``part``, ``block``: blocks in this order hold the documents in order;
* ``first_id``: token ids of the same part before the block;
* ``doc_ids``, ``lengths``: the documents in the block, each with its number of token ids;
* ``ids``: the compressed token ids of all of them, one document after another.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm.id_coder import decode_block, encode_block

BLOCK_IDS = 1 << 20
BATCH_BYTES = 8 << 20
MEMO_WORDS = 1_000_000
LINE_WORDS = 2000
WORD_END_MARK = "</w>"
NO_IDS = np.zeros(0, np.int32)
#: A letter that stays one letter when normalised (İ becomes i and a mark), and a symbol that ends
#: its word; apostrophes and the marks of added tokens are left out.
_WORD_END = r"([A-Za-zÀ-ÖØ-öø-įı-ɏА-Яа-я])([-.,;:!?$#*&%()/=+_])"
_LETTERS = r"^\pL+$"
ADDED_MARK = "<"


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts word by word, and each distinct word once while it is remembered.

    Only for tokenizers that ignore case, drop white space, and never merge
    across it or from a letter to a symbol. Others encode whole texts.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        self.n_kinds = self.library.get_vocab_size(with_added_tokens=True)
        probe = ["Ab, c-d.\n x'll 12e!$$ é* ab", "ab , c -d . x'll 12e !$$ é * ab"]
        whole, cut = self._ids(probe)
        self.separable = whole.tolist() == cut.tolist()
        #: Whether a token ends its word, by token id.
        self.last = np.zeros(self.n_kinds, bool)
        ends = [i for token, i in self.library.get_vocab().items() if token.endswith(WORD_END_MARK)]
        self.last[ends] = True
        self.place: dict[str, int] = {}
        self.known = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.int32) for e in encoded]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the number of each word."""
        plain = pc.match_substring_regex(words, _LETTERS).to_numpy(zero_copy_only=False).copy()
        at = np.flatnonzero(plain)
        lines = [at[i : i + LINE_WORDS] for i in range(0, len(at), LINE_WORDS)]
        # Words of letters alone are encoded in lines of many; the end of each shows in its last token.
        joined = self._ids([" ".join(_strings(words.take(pa.array(line)))) for line in lines])
        for line, ids in zip(lines, joined):
            if self.last[ids].sum() != len(line):  # a letter that is rewritten as several characters
                plain[line] = False
        joined = np.concatenate([NO_IDS, *(ids for line, ids in zip(lines, joined) if plain[line[0]])])
        others = self._ids(_strings(words.filter(pa.array(~plain))))
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(np.flatnonzero(self.last[joined]), prepend=-1)
        sizes[~plain] = [len(ids) for ids in others]
        ids = np.zeros(sizes.sum(), np.int32)
        from_line = np.repeat(plain, sizes)
        ids[from_line] = joined
        ids[~from_line] = np.concatenate([NO_IDS, *others])
        return ids, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self.separable:
            found = self._ids(texts.to_pylist())
            lengths = np.array([len(ids) for ids in found], np.int64)
            return np.concatenate([NO_IDS, *found]), lengths
        texts = pc.replace_substring(texts, "\n", " ")
        if not pc.any(pc.match_substring(texts, ADDED_MARK)).as_py():
            texts = pc.ascii_lower(texts)
        lists = pc.split_pattern(pc.replace_substring_regex(texts, _WORD_END, r"\1 \2"), " ")
        words = lists.flatten().dictionary_encode()
        distinct, indices = words.dictionary, words.indices.to_numpy()
        place = np.fromiter(map(self.place.get, _strings(distinct), repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(place < 0)
        new_ids, new_sizes = self._encode_words(distinct.take(pa.array(missing)))
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(new_sizes)])
        known = np.concatenate([self.known, new_ids])
        place[missing] = len(self.ends) - 1 + np.arange(len(missing))
        place = place[indices]
        starts, sizes = ends[place], ends[place + 1] - ends[place]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
        bounds = upto[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        if len(self.place) + len(missing) <= MEMO_WORDS:
            self.place.update(zip(_strings(distinct.take(pa.array(missing))), range(len(self.ends) - 1, len(ends))))
            self.known, self.ends = known, ends
        return ids, np.diff(bounds)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this process: what it remembers serves all tasks that run here."""
    return WordEncoder(tokenizer)


def _batches(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``limit`` bytes of text, or one longer text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, before + limit, "right")))
        yield first, last
        first = last


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the token ids of all documents below ``path``, by ascending id.

    ``tokenizer`` is the content of a tokenizer's JSON file. ``end_id`` follows
    the ids of every document. A null or empty text is that one id. Null ids come
    first, equal ids in a fixed order, and repeated rows are all written. Other columns are
    ignored, and an empty table gives files without blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        part = written = block = held = 0
        keys: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal keys, sizes, ids, held, written, block
            lengths, every = np.concatenate(sizes), np.concatenate(ids)
            columns = [
                pa.array([part], pa.int32()),
                pa.array([block], pa.int64()),
                pa.array([written], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.concat_arrays(keys)),
                pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.array(lengths)),
                pa.array([encode_block(every, encoder.n_kinds)], pa.binary()),
            ]
            written, block, held = written + len(every), block + 1, 0
            keys, sizes, ids = [], [], []
            return pa.record_batch(columns, ["part", "block", "first_id", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for first, last in _batches(batch.column(1)):
                part = batch.column(2)[first].as_py()
                found, lengths = encoder.encode(batch.column(1)[first:last])
                found = np.insert(found, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                upto = np.cumsum(lengths)
                # Close a block with the document that fills it.
                done = 0
                while done < len(lengths):
                    before = upto[done - 1] if done else 0
                    stop = int(np.searchsorted(upto, before + BLOCK_IDS - held)) + 1
                    stop = min(stop, len(lengths))
                    keys.append(batch.column(0)[first + done : first + stop])
                    sizes.append(lengths[done:stop])
                    ids.append(found[before : upto[stop - 1]])
                    held += upto[stop - 1] - before
                    done = stop
                    if held >= BLOCK_IDS:
                        yield close()
        if held:
            yield close()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    blocks = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        run,
        f"part int, block long, first_id long, doc_ids array<{kind}>, lengths array<long>, ids binary",
    )
    blocks.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start, token_ids) of every document in the files below ``path``.

    ``start`` is the number of token ids of all documents before it. A damaged
    block raises an error.
    """
    return _documents(spark, path, id_column, "token_ids array<int>", _lists)


def describe_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document, from decoded files.

    The checksum is that of the token ids as little-endian unsigned 32-bit integers.
    """
    return _documents(spark, path, id_column, "n_tokens long, ids_crc32 long", _sums)


def _lists(ids: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))]


def _sums(ids: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
    data, at = memoryview(ids.tobytes()), np.concatenate([[0], 4 * np.cumsum(lengths)]).tolist()
    sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
    return [pa.array(lengths), pa.array(sums, pa.int64())]


def _documents(spark: SparkSession, path: str, id_column: str, columns: str, describe) -> DataFrame:
    names = ["part", "id", "start", *(c.split(" ")[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first_id, keys, lengths, ids in zip(*batch.columns):
                sizes = lengths.values.to_numpy()
                starts = first_id.as_py() + np.cumsum(sizes) - sizes
                arrays = [pa.array(np.full(len(sizes), part.as_py(), np.int32)), keys.values, pa.array(starts)]
                arrays += describe(decode_block(ids.as_py()), sizes)
                yield pa.record_batch(arrays, names)

    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    found = blocks.select("part", "first_id", "doc_ids", "lengths", "ids").mapInArrow(
        run, f"part int, id {kind}, start long, {columns}"
    )
    # One row per written part: at most as many as there were tasks.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(parts, "part").select(
        F.col("id").alias(id_column), (F.col("start") + F.col("before")).alias("start"), *names[3:]
    )
