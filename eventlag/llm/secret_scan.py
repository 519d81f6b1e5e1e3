"""Secrets in texts, also behind layers of URL, Unicode, base64 and compressed encoding.

A work list starts with the text itself. Every layer is scanned, then unwrapped in each way
that applies; what comes out is a further layer unless the document had it before. Each
character of a layer knows which part of the original text it came from, so what is found
inside an encoding is reported as a span of the original. Compressed data are unpacked and
scanned a piece at a time, whatever their size; no part of them stands for a secret alone, so
the span is all of them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:\r?\n[A-Za-z0-9+/_-]+)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: ASCII characters in UTF-16, of either byte order.
_WIDE = re.compile(rb"(?:[\t\n\r -~]\0){8,}[\t\n\r -~]?")

#: Bytes that are unpacked at a time, and how many of them are scanned again with the next ones.
PIECE = 1 << 20
OVERLAP = 1 << 12
#: Pieces end where no encoded run is open. A run of more unpacked bytes than this is cut all
#: the same; as an encoding inside may then be missed, its compressed data count as not cleared.
MAX_RUN = 64 << 20
#: Bytes that encoded runs consist of; a zero byte may belong to UTF-16.
_IN_RUN = np.isin(np.arange(256), np.frombuffer(b"\0\r\n+/_-=%\\" + string.ascii_letters.encode() + string.digits.encode(), np.uint8))

Span = tuple[int, int, int]


def find_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of each secret written plainly in ``text``; kinds by place in KINDS."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What compressed ``data`` hold, a piece at a time, up to where they are damaged; nothing for others."""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
        unpack = zlib.decompressobj(47)
        try:
            while data and not unpack.eof:
                yield unpack.decompress(data, PIECE)
                data = unpack.unconsumed_tail
            yield unpack.flush()
        except zlib.error:
            return
        data = unpack.unused_data


def _packed_kinds(data: bytes) -> tuple[set[int], bool] | None:
    """Kinds of the secrets in compressed data, and whether all was cleared; None for other data."""
    kinds, cleared, size = set(), True, 0
    held, known = b"", 0  # bytes not let go yet, and how many of them were scanned
    for piece in _unpacked(data):
        size += len(piece)
        new = len(held)
        held += piece
        raw = np.frombuffer(held, np.uint8)[max(new - 1, 0) :]
        apart = ~_IN_RUN[raw]
        apart[1:] |= (raw[1:] == 0) & (raw[:-1] == 0)
        breaks = np.flatnonzero(apart)
        if len(breaks):
            cut = max(new - 1, 0) + int(breaks[-1]) + 1
        elif len(held) - known > MAX_RUN:
            cut, cleared = len(held), False
        else:
            continue
        if cut > known:
            inside = scan(_characters(held[:cut])[0], False)
            kinds.update(k for _, k, _ in inside[1])
            cleared &= not inside[2]
            held, known = held[max(0, cut - OVERLAP) :], min(cut, OVERLAP)
    if not size:
        return None
    inside = scan(_characters(held)[0], False)
    return kinds.union(k for _, k, _ in inside[1]), cleared and not inside[2]


def _characters(data: bytes) -> tuple[str, np.ndarray | None]:
    """``data`` as text, whatever its character set, and which bytes became characters (None: all).

    Secrets and encodings are ASCII, which UTF-8, UTF-16 and most older sets share, so every
    other byte can stand for itself.
    """
    if b"\0" not in data:
        return data.decode("latin-1"), None
    raw = np.frombuffer(data, np.uint8)
    kept = np.ones(len(raw), bool)
    for m in _WIDE.finditer(data):
        kept[m.start() : m.end()] = raw[m.start() : m.end()] != 0
    return raw[kept].tobytes().decode("latin-1"), kept


def _percent(run: str) -> bytes:
    return bytes.fromhex(run.replace("%", ""))


def _escape(run: str) -> bytes | str:
    width = 6 if run[1] == "u" else 4
    codes = [int(run[i + 2 : i + width], 16) for i in range(0, len(run), width)]
    if width == 4:
        return bytes(codes)
    return b"".join(c.to_bytes(2, "little") for c in codes).decode("utf-16-le", "replace")


def _base64(run: str) -> bytes:
    core = run.rstrip("=").replace("-", "+").replace("_", "/").replace("\r", "").replace("\n", "")
    core = core[: len(core) - (len(core) % 4 == 1)]  # one character alone holds no byte
    return base64.b64decode(core + "=" * (-len(core) % 4))


def _runs(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


def _even_lines(text: str) -> Iterator[tuple[int, int]]:
    """Base64 over several lines of one length, the last of which may be shorter.

    Other words that stand on the line before or after are no part of it.
    """
    for m in _LINES.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, *m.span())]
        sizes = [b - a for a, b in lines] + [0, 0]
        first = 0
        while first < len(lines):
            last = first
            while sizes[last + 1] == sizes[first]:
                last += 1
            if last > first or sizes[first + 1] != sizes[first + 2]:
                last += 0 < sizes[last + 1] < sizes[first]
            if last > first:
                yield lines[first][0], lines[last][1]
            first = last + 1


#: A character that each encoding needs, how to find its runs and how to decode one.
_WRAPPINGS: tuple[tuple[str, Callable[[str], Iterator[tuple[int, int]]], Callable[[str], bytes | str]], ...] = (
    ("%", _runs(_PERCENT), _percent),
    ("\\", _runs(_ESCAPE), _escape),
    ("", _runs(_BASE64), _base64),
    ("\n", _runs(_LINES), _base64),
    ("\n", _even_lines, _base64),
)


def _unwrapped(text: str, places: np.ndarray | None, runs, decode) -> tuple[tuple | None, list]:
    """``text`` with every run of one encoding decoded, and where its characters came from.

    ``places`` has start and end of each character in the original, or is None if nobody asks.
    Compressed runs stay as they are; the second result has ``(start, end, kinds, cleared)`` of each.
    """
    parts, origins, packed, at = [], [], [], 0
    for a, b in runs(text):
        plain, kept = decode(text[a:b]), None
        size = len(plain)
        if isinstance(plain, bytes):
            inside = _packed_kinds(plain)
            if inside:
                packed.append((*_origin(places, a, b), *inside))
                continue
            plain, kept = _characters(plain)
        if not plain:
            continue
        parts += [text[at:a], plain]
        if places is not None:
            spots = np.arange(size + 1) if kept is None else np.append(np.flatnonzero(kept), size)
            edges = a + spots * (b - a) // size  # in step with the encoded characters
            last = np.maximum(edges[1:], edges[:-1] + 1) - 1
            origins += [places[:, at:a], np.stack((places[0, edges[:-1]], places[1, last]))]
        at = b
    if not parts:
        return None, packed
    inner = "".join([*parts, text[at:]])
    return (inner, None if places is None else np.concatenate([*origins, places[:, at:]], axis=1)), packed


def _origin(places: np.ndarray | None, a: int, b: int) -> tuple[int, int]:
    """The stretch of the original that characters ``a`` to ``b`` of a layer came from."""
    return (0, 0) if places is None else (int(places[0, a:b].min()), int(places[1, a:b].max()))


def scan(text: str, placed: bool = True) -> tuple[list[Span], list[Span], list[tuple[int, int]]]:
    """Plain spans, all spans (those behind encodings included) and compressed data that were not cleared.

    Without ``placed``, what is behind encodings has no place, which saves memory.
    """
    base = find_spans(text)
    if "%" not in text and "\\" not in text and not _BASE64.search(text):
        return base, base, []
    found, closed = set(base), set()
    seen = {text}
    work = [(text, np.arange(len(text)) + [[0], [1]] if placed else None)]
    while work:
        layer, places = work.pop()
        for mark, runs, decode in _WRAPPINGS:
            if mark not in layer:
                continue
            inner, packed = _unwrapped(layer, places, runs, decode)
            for a, b, kinds, cleared in packed:
                found.update((a, kind, b) for kind in kinds)
                if not cleared:
                    closed.add((a, b))
            if inner is None or inner[0] in seen:
                continue
            seen.add(inner[0])
            work.append(inner)
            for a, kind, b in find_spans(inner[0]):
                start, end = _origin(inner[1], a, b)
                found.add((start, kind, end))
    return base, sorted(found), sorted(closed)


def redacted(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """``text`` with each stretch that spans cover replaced by ``mask``."""
    parts, at = [], 0
    for a, _, b in spans:
        if a >= at:
            parts += [text[at:a], mask]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            base, spans, closed = scan(value.as_py() or "")
            counts = [sum(k == kind for _, k, _ in base) for kind in range(3)]
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), len(spans) - len(base), len(closed)))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
        kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_hidden", "n_closed"],
        )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of each row of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    ``n_assign``, ``n_access`` and ``n_hex`` count the secrets written plainly and
    ``base_sha256`` is the digest of their spans; ``spans`` lists all spans as
    ``kind:start:end`` in code points of the original text, end exclusive. ``n_hidden`` are
    those found only behind an encoding, ``n_closed`` compressed data that could not be cleared.
    Null and empty texts have no spans; repeated rows give repeated results.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        _scan_batches,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_hidden long, n_closed long",
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` masked and ``n_chars``, if there, counted anew.

    Compressed data that could not be cleared are masked as well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column("text"):
                text = value.as_py()
                _, spans, closed = scan(text or "")
                spans = sorted([*spans, *((a, 0, b) for a, b in closed)])
                texts.append(redacted(text, spans) if spans else text)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            if "n_chars" in columns:
                counts = [old.as_py() if t is None else len(t) for old, t in zip(columns["n_chars"], texts, strict=True)]
                columns["n_chars"] = pa.array(counts, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return documents.mapInArrow(run, documents.schema)
