"""Text to pieces of a SentencePiece vocabulary and back, by the best path through a lattice.

A text is cut in front of every run of spaces, since no piece has a space
after another character. The lattice of each distinct word joins its
substrings to the piece table; the best path has the highest sum of piece
scores. The vocabulary is ordered by how early a piece was merged, so a piece
scores as a word of that rank does in a Zipf distribution. Characters outside
the vocabulary become byte pieces, which makes decoding exact.

The ids are not those of the SentencePiece library, which applies merges in
order instead of looking for the best path: a text gets about 6% more tokens
here. A model trained on the library's ids needs the library's encoder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import lattice
from gridlens.llm.language_id import by_size

SPACE = "▁"
MEMO_WORDS = 600_000
UNKNOWN_SCORE = -30.0
_WORDS = re.compile(" *[^ ]+| +")
_WORDS_IN_LINES = re.compile(" *[^ \\n]+| +|\\n")


class Segmenter:
    """Encoder and decoder for one vocabulary, given as the content of its model file.

    Spaces are written as "▁", so a text that holds that character itself
    gets it as byte pieces. Unlike the library's default, no space is put in
    front of the text, and decoding returns every character unchanged.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        everything = range(library.vocab_size())
        self.bytes = {
            int(library.id_to_piece(i)[3:5], 16): i for i in everything if library.is_byte(i)
        }
        ids = [
            i
            for i in everything
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))
        ]
        #: Spaces instead of marks, so that a literal mark stays a different character.
        self.strings = [library.id_to_piece(i).replace(SPACE, " ") for i in ids]
        self.ids = np.array([*ids, -1], np.int32)
        ranks = np.array([max(1.0, -library.get_score(i)) for i in ids])
        self.scores = np.append(-np.log(np.minimum(ranks, len(everything)) + 1), 0.0)
        self.number = {s: k for k, s in enumerate(self.strings)}
        self.table = lattice.PieceTable(self.strings)
        self.text_of = {i: s.encode() for i, s in zip(ids, self.strings)}
        self.text_of |= {i: bytes([b]) for b, i in self.bytes.items()}
        #: Where no piece holds a line feed, it is a cut too.
        lines = not any("\n" in s for s in self.strings)
        self.units = _WORDS_IN_LINES if lines else _WORDS
        self.memo: dict[str, list[int]] = {}

    def _pieces(self, char: str, piece: int) -> list[int]:
        if piece >= 0:
            return [int(self.ids[piece])]
        return [self.bytes[b] for b in reversed(char.encode())]

    def _bulk(self, words: list[str]) -> None:
        grid, lengths = lattice.letters(words)
        found = lattice.edges(grid, self.table)
        last, used = lattice.best_path(found, lengths, self.scores, UNKNOWN_SCORE)
        rows, end, steps = np.arange(len(words)), lengths, []
        while len(rows):
            steps.append((rows, used[rows, end]))
            end = end - last[rows, end]
            rows, end = rows[end > 0], end[end > 0]
        row = np.concatenate([r for r, _ in reversed(steps)])
        piece = np.concatenate([p for _, p in reversed(steps)])
        order = np.argsort(row, kind="stable")
        ids = self.ids[piece[order]].tolist()
        ends = np.cumsum(np.bincount(row, minlength=len(words))).tolist()
        self.memo.update(
            (word, ids[start:end]) for word, start, end in zip(words, [0, *ends], ends)
        )
        for at in np.unique(row[piece < 0]).tolist():
            self.memo[words[at]] = self._long(words[at])

    def _long(self, word: str) -> list[int]:
        """A word of any length or with unknown characters, with memory in proportion to it."""
        number = self.number
        best, back = [0.0], [(0, -1)]
        for end in range(1, len(word) + 1):
            top = (best[end - 1] + UNKNOWN_SCORE, 1, -1)
            for length in range(1, min(end, self.table.longest) + 1):
                piece = number.get(word[end - length : end], -1)
                if piece >= 0 and (value := best[end - length] + self.scores[piece]) > top[0]:
                    top = (value, length, piece)
            best.append(top[0])
            back.append(top[1:])
        end, out = len(word), []
        while end:
            length, piece = back[end]
            out += self._pieces(word[end - 1], piece)
            end -= length
        return out[::-1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        listed = [self.units.findall(t) for t in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = sorted(set().union(*listed).difference(self.memo), key=len)
        short = [w for w in new if len(w) <= lattice.WORD_CHARS]
        for i in range(0, len(short), 20_000):
            self._bulk(short[i : i + 20_000])
        for word in new[len(short) :]:
            self.memo[word] = self._long(word)
        return [list(chain.from_iterable(map(self.memo.__getitem__, words))) for words in listed]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).decode()


def encode_documents(
    docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_tokens, token_ids, round_trip) of every row.

    ``round_trip`` tells whether decoding gives the text back. An empty text
    has no tokens; a null text has null ``token_ids`` and ``round_trip``, and
    zero tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model)
        for batch in batches:
            first = 0
            for part in by_size((t.as_py() or "" for t in batch.column(1))):
                rows = batch.slice(first, len(part))
                first += len(part)
                ids = segmenter.encode(part)
                same = [segmenter.decode(i) == t for i, t in zip(ids, part)]
                null = [not t.is_valid for t in rows.column(1)]
                ids = [None if gone else i for gone, i in zip(null, ids)]
                same = [None if gone else s for gone, s in zip(null, same)]
                counts = [len(i or ()) for i in ids]
                yield pa.record_batch(
                    [
                        rows.column(0),
                        pa.array(counts, pa.int64()),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array(same, pa.bool_()),
                    ],
                    ["id", "n_tokens", "token_ids", "round_trip"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(
        run, f"id {kind}, n_tokens long, token_ids array<int>, round_trip boolean"
    )
    return encoded.withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """(id, text) from (id, token_ids); null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model)
        for batch in batches:
            ids = batch.column(1).to_pylist()
            texts = [None if i is None else segmenter.decode(i) for i in ids]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), "token_ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column)
