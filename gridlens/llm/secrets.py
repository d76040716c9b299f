"""Credentials in text: fixed formats, and strings that do not compress in their context.

Three formats are matched directly: assignments to a password-like name,
access keys and long hexadecimal runs. Beyond them, every long string that
follows a word such as "credential" or "bearer" and holds a digit is a candidate, and so are
the strings that follow it without a word between: keys and tokens are often written in
several lines or parts. A candidate
is compressed with zstandard together with the text around it, primed with a
dictionary of common identifiers; ordinary names add few bytes, random keys
as many as any random string of their length and alphabet. Candidates with a
high marginal size are reported.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SENSITIVE = re.compile(
    r"(?ai:passphrase|password|passwd|pwd|secret|token|api[_ -]?key|private[_ -]?key"
    r"|access[_ -]?key|credential|bearer|authorization|client[_ -]?id|signature)"
)
LEAST_LENGTH = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
_DIGIT = re.compile(r"[0-9]")
#: What may stand between two lines or parts of one secret.
_GAP = re.compile(r"(?:\\[nr]|[\W_])*")
#: The last line of a key block, which may be short or without a digit. Line breaks may be escaped.
_BREAK = r"(?:\\[nr]|[\s\"',])+"
_LAST_LINE = re.compile(_BREAK + r"([A-Za-z0-9+/=]{1,80})" + _BREAK + "-----END")
#: Text without any of these, in lower case, cannot match the two patterns that name a secret.
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "authorization")
_HINTS += ("client", "signature")
REACH = 64
CONTEXT = 256
NOVEL_SHARE = 0.9
#: Alphabets that keys are written in, smallest first; the last one holds every candidate.
ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters + "+/",
)

#: Names common in source code and configuration, which prime the compressor.
IDENTIFIERS = """
abstract access account action address algorithm allocate application argument array async
attribute authentication authorization available background boolean buffer builder button
callback category certificate character checksum children class client collection column
command comment component config configuration connection constant constructor container
content context controller counter create credential current database datetime default delete
dependency description destination development directory document download element encoding
endpoint environment error event example exception execute export expression extension factory
field filename filter format function generate get global handler hash header hostname identifier
image implementation import index information initialize input instance integer interface
internal iterator json key language length library listener local location logger manager
message metadata method middleware model module namespace network notification number object
offset operation option output package parameter parent password path pattern permission
placeholder pointer policy port position private process production profile project property
protocol provider public query queue random receive record reference register release repository
request resource response result return schedule schema script secret security select separator
sequence serialize server service session settings signature source standard state static status
storage string structure subscription system table target template temporary test thread
timeout timestamp token transaction transform update upload user username utility validate value
variable version view window worker workspace wrapper
"""


class NoveltyMeter:
    """Bytes that a string adds to the compressed size of the text around it."""

    def __init__(self) -> None:
        words = IDENTIFIERS.split()
        names = " ".join([*words, *(f"{a}_{b}" for a, b in zip(words, words[7:]))])
        self.compressor = zstandard.ZstdCompressor(
            level=6,
            dict_data=zstandard.ZstdCompressionDict(
                names.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
            ),
            write_content_size=False,
        )

    def added(self, candidate: str, before: str, after: str) -> int:
        around = (before + after).encode()
        size = len(self.compressor.compress(around))
        return len(self.compressor.compress(around + b"\n" + candidate.encode())) - size

    def is_random(self, candidate: str, before: str, after: str) -> bool:
        """Whether the string adds about its length, or what a random one like it adds.

        Entropy coding shortens long random strings too, the more the smaller their alphabet.
        """
        added = self.added(candidate, before, after)
        if added >= NOVEL_SHARE * len(candidate):
            return True
        return added >= NOVEL_SHARE * self.added(random_like(candidate), before, after)


def random_like(candidate: str) -> str:
    """A random string of the same length and alphabet, always the same one."""
    used = set(candidate)
    letters = next((a for a in ALPHABETS if used.issubset(a)), ALPHABETS[-1])
    drawn = np.random.default_rng(7).integers(0, len(letters), len(candidate))
    return np.frombuffer(letters.encode(), np.uint8)[drawn].tobytes().decode()


class _Intervals:
    """Spans merged where they overlap, for quick look-ups."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touch(self, start: int, end: int) -> bool:
        i = bisect_right(self.ends, start)
        return i < len(self.starts) and self.starts[i] < end


def find_secrets(text: str, meter: NoveltyMeter) -> list[tuple[int, int, int]]:
    """(start, end, kind index) by start, in code points; the kinds are those of ``KINDS``."""
    lower = text.lower()
    hinted = any(hint in lower for hint in _HINTS)
    spans = [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] if hinted else []
    spans += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), 2) for m in _HEX.finditer(text)]
    known = _Intervals(spans)
    # Every candidate once, in order, since each sensitive word looks at the next ones only.
    strings = [m.span() for m in _CANDIDATE.finditer(text)] if hinted else []
    at = done = width = 0
    measured = -1
    for word in _SENSITIVE.finditer(text) if strings else ():
        # A candidate may begin in reach and run on; it is never cut at the edge of the reach.
        last_end = None
        begin = max(done, word.end())
        while at < len(strings) and strings[at][1] - max(strings[at][0], begin) < LEAST_LENGTH:
            at += 1
        for i in range(at, len(strings)):
            a, b = max(strings[i][0], begin), strings[i][1]
            if a <= measured:
                break
            if a > word.end() + REACH and (
                last_end is None or a > last_end + REACH or not _GAP.fullmatch(text, last_end, a)
            ):
                break
            last_end = b
            if known.touch(a, b):
                done = b
                continue
            measured = a
            # The readable claims of a signed token stand between dots.
            same_token = width and a == done + 1 and text[done] == "."
            # A line as wide as the secret before it may be its next line, with or without a digit.
            if not same_token and b - a != width and not _DIGIT.search(text, a, b):
                continue
            before, after = text[max(0, a - CONTEXT) : a], text[b : b + CONTEXT]
            if same_token or meter.is_random(text[a:b], before, after):
                spans.append((a, b, 3))
                done, width = b, b - a
                if last := _LAST_LINE.match(text, b):
                    spans.append((*last.span(1), 3))
                    done = last.end(1)
                    break
    return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[SECRET]") -> str:
    """The text with every span, or chain of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def scan_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Secrets of every row: counts by fixed format, a digest of those spans, and all spans.

    Spans are written ``kind:start:end`` in code points, the end exclusive. A
    null or empty text has none.
    """
    columns = ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    types = ["", "long", "long", "long", "string", "string"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for batch in batches:
            counts, digests, listed = ([], [], []), [], []
            for value in batch.column(1):
                text = value.as_py()
                found = find_secrets(text or "", meter)
                for kind, column in enumerate(counts):
                    column.append(sum(s[2] == kind for s in found))
                base = _joined([s for s in found if s[2] < 3])
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                listed.append(_joined(found))
            arrays = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts)]
            arrays += [pa.array(digests, pa.string()), pa.array(listed, pa.string())]
            yield pa.record_batch(arrays, columns)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    types[0] = rows.schema["id"].dataType.simpleString()
    schema = ", ".join(f"{c} {t}" for c, t in zip(columns, types))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with each secret in the text replaced by a mark; null stays null."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for batch in batches:
            texts = (t.as_py() for t in batch.column(at))
            clean = [t and redact(t, find_secrets(t, meter)) for t in texts]
            columns = [*batch.columns[:at], pa.array(clean, pa.string()), *batch.columns[at + 1 :]]
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
