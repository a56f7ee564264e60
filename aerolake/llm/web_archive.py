"""Derive metadata and plain-text records from the response records of web archives (WARC)."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_tag_name = re.compile(r"/?[a-zA-Z][a-zA-Z0-9]*")
_href = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_charset = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)
#: Elements whose content is no text.
HIDDEN = ("script", "style", "noscript", "template")
#: Elements that begin and end on a line of their own.
BLOCKS = frozenset(
    "p div br li ul ol h1 h2 h3 h4 h5 h6 tr table section article header footer nav title pre blockquote".split()
)
#: Source headers that both derived records repeat.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")
_NAMED = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Payload-Digest", "Content-Length", "Content-Type", *KEPT)
_spelling = {name.lower(): name for name in _NAMED}


def parse_record(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers and block of one WARC record, or None if it is not one.

    Header names count in any case; those that matter here come back in their usual spelling.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not first.upper().startswith("WARC/"):
        return None
    fields = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
    headers = {_spelling.get(name.lower(), name): value for name, value in fields}
    length = headers.get("Content-Length", "")
    return headers, rest[: int(length)] if length.isdecimal() else rest


def _unchunked(body: bytes) -> bytes:
    """The body of a chunked transfer; what is not in chunks stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts) if parts else body


def _inflated(body: bytes) -> bytes:
    """A gzip or deflate body, as far as it can be read; one that is neither stays as it is."""
    for window in (47, -15):  # with a gzip or zlib header, and without
        reader, out = zlib.decompressobj(window), []
        try:
            for at in range(0, len(body), 1 << 16):
                out.append(reader.decompress(body[at : at + (1 << 16)]))
        except zlib.error:
            pass
        if any(out):
            return b"".join(out)
    return body


def http_payload(block: bytes) -> tuple[list[str], str, bytes]:
    """Header lines, content type and decoded payload of an HTTP response."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap:
        return [], "", block
    lines = [line for line in head.decode("latin-1").split("\r\n")[1:] if line]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if "chunked" in fields.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    if fields.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        payload = _inflated(payload)
    return lines, fields.get("content-type", ""), payload


def is_text(content_type: str, payload: bytes) -> bool:
    """Whether a payload can be converted to text; without a type, null bytes tell that it cannot."""
    kind = content_type.split(";")[0].strip().lower()
    return kind.startswith("text/") or kind.endswith(("xml", "json")) if kind else b"\0" not in payload[:1024]


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Text, title and link targets of an HTML page.

    One pass from left to right.  Every search for an end starts where the last tag ended, and one
    that finds nothing is not repeated, so broken pages take no longer than others.
    """
    missing, out, title, links, at = set(), [], None, [], 0

    def find(end: str, start: int, low: str | None = None) -> int:
        found = -1 if end in missing else (low or page).find(end, start)
        if found < 0:
            missing.add(end)
        return found

    lower = page.lower() if len(page.lower()) == len(page) else page.translate(_ASCII_LOWER)
    while (start := page.find("<", at)) >= 0:
        out.append(page[at:start])
        if page.startswith("<!--", start) and (end := find("-->", start + 4)) >= 0:
            out.append(" ")
            at = end + 3
            continue
        name = _tag_name.match(page, start + 1)
        if (name is None and page[start + 1 : start + 2] not in ("/", "!", "?")) or (end := find(">", start)) < 0:
            out.append("<")
            at = start + 1
            continue
        kind, at = name[0].lower() if name else "", end + 1
        out.append("\n" if kind.strip("/") in BLOCKS else " ")
        if kind == "a" and (target := _href.search(page, start, at)):
            links.append("".join(x or "" for x in target.groups()))
        elif kind == "title" and title is None and (end := find("</title", at, lower)) >= 0:
            title = page[at:end]
        elif kind in HIDDEN and (end := find(f"</{kind}", at, lower)) >= 0:
            at = end
    out.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(out)).split("\n"))
    return "\n".join(line for line in lines if line), title, links


_ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple[str, str, bytes]:
    """(record id, block digest, record) of a record derived from ``source``.

    The id follows from the source's, so a repeated run writes the same record.
    """
    refers_to = source.get("WARC-Record-ID", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to}
    headers |= {name: source[name] for name in KEPT if name in source}
    if "WARC-Payload-Digest" in source:
        headers["WARC-Source-Payload-Digest"] = source["WARC-Payload-Digest"]
    headers |= {"WARC-Block-Digest": _digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return record_id, headers["WARC-Block-Digest"], head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record: bytes) -> list[tuple]:
    """The metadata record of a response and, if it is text, the conversion; nothing for other records."""
    parsed = parse_record(record)
    if parsed is None or parsed[0].get("WARC-Type") != "response":
        return []
    source, block = parsed
    http, content_type, payload = http_payload(block)
    fields, made = [], []
    if is_text(content_type, payload):
        found = _charset.search(content_type) or _charset.search(payload[:2048].decode("latin-1"))
        try:
            page = payload.decode(found[1] if found else "utf-8", "replace")
        except LookupError:
            page = payload.decode("utf-8", "replace")
        text, title, links = read_page(page)
        fields += [("title", " ".join(html.unescape(title).split()))] if title is not None else []
        fields += [("outlink", html.unescape(link).strip()) for link in links]
        made.append(("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    fields += [("http-header", line) for line in http]
    about = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields).encode("utf-8", "replace")
    made.insert(0, ("metadata", "application/warc-fields", about))
    out = []
    for kind, content_type, data in made:
        record_id, digest, built = build_record(kind, source, content_type, data)
        uri, payload_digest = source.get("WARC-Target-URI"), source.get("WARC-Payload-Digest")
        out.append((kind, record_id, source.get("WARC-Record-ID"), uri, payload_digest, digest, built))
    return out


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for every response in ``responses`` (``page_id``, ``record``: one WARC record).

    Chunked, gzip and deflate bodies are decoded.  Responses that are no text, such as images, have
    only the metadata record.

    Returns ``page_id``, ``warc_type`` (metadata or conversion), ``record_id``, ``refers_to`` (the
    response's id), ``target_uri``, ``source_digest``, ``block_digest`` and ``record``, the whole
    record ready to be appended to an archive.  Both records name the response they come from and
    keep its address, date and payload digest.  Null, broken and other records give nothing,
    repeated ones give their records each time, and an empty table gives none.
    """
    names = ["page_id", "warc_type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest", "record"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                rows = [(page, *x) for page, r in zip(part["page_id"], part["record"]) if r is not None for x in derive(bytes(r))]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})

    schema = "page_id long, warc_type string, record_id string, refers_to string, target_uri string, source_digest string, block_digest string, record binary"
    return responses.selectExpr("cast(page_id as bigint) page_id", "record").mapInPandas(run, schema)
