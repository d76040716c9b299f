"""Token counts of documents under a SentencePiece BPE vocabulary.

Most words of a text are one token each. Before any text is read, every
vocabulary string is encoded alone, and those that come back as one token
form a table of whole words. A text is then cut where no merge can cross (in
front of each run of spaces), whole words count one, and only the remaining
pre-tokens go through the merge procedure, once each per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MEMO_WORDS = 400_000
_UNITS = re.compile(" +[^ ]*")


class PretokenCounter(dict):
    """Number of tokens by pre-token, without its first space."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        words = [p[1:] for p in pieces if p[:1] == SPACE and len(p) > 1 and SPACE not in p[1:]]
        self.whole = {
            w: 1 for w, ids in zip(words, self.library.encode(words)) if len(ids) == 1
        }
        self.whole[""] = 1
        #: A piece with a space after another character would let merges cross a cut.
        self.separable = not any(SPACE in p.lstrip(SPACE) for p in pieces) and [
            self.library.id_to_piece(i) for i in self.library.encode("a  a ")
        ] == [SPACE + "a", SPACE, SPACE + "a", SPACE]
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
            self.update(self.whole)
        n = self[word] = len(self.library.encode(word))
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.separable or SPACE in text or "\0" in text:
            return len(self.library.encode(text))
        if text[0] == " " or "  " in text:
            return sum(self[u[1:]] for u in _UNITS.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


def count_tokens(
    docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens) of every row; a null text counts as empty.

    ``model`` is the content of a SentencePiece model file. Repeated rows are
    counted one by one, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PretokenCounter(model)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_column).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
