"""Credentials in texts: candidates by pattern, and encoded keys confirmed by their structure.

Three patterns report on sight: assignments to secret-sounding names, access key ids, and long hex runs.  Other
candidates are decoded first and only reported if what they hold is built like a key: nested DER lengths that add
up, the key formats of SSH, or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode, urlsafe_b64decode
from binascii import Error, unhexlify
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import numbered_columns, with_texts
from quarry.sources.tables import read_table

KINDS = ("assign", "access", "hex", "token", "key")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG_WORD = re.compile(r"(?<!\S)\S{20}")
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:\s|\\[rn])*+(?:[A-Z][A-Za-z-]*+:\s*+[^\s\\]++(?:\s|\\[rn])++)++)?+([A-Za-z0-9+/=\s\\]+)-----END \1-----")
SIGNED = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.(eyJ[\w-]+)\.([\w-]*)", re.A)
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
HEX_ANY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")

SSH_KEY = b"openssh-key-v1\x00"
PASSWORD_CIPHERS = tuple(b"\x2a\x86\x48\x86\xf7\x0d\x01" + end for end in (b"\x05", b"\x0c\x01"))  # object ids of PKCS 5 and 12


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet, with or without padding; empty if it is none."""
    text = text.rstrip("=")
    try:
        return b64decode(text.replace("-", "+").replace("_", "/") + "=" * (-len(text) % 4), validate=True)
    except (Error, ValueError):
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``; None if it does not fit into ``data``."""
    if at + 2 > len(data):
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length & 0x80:
        more = length & 0x7F
        if not 1 <= more <= 4 or at + more > len(data):
            return None
        length, at = int.from_bytes(data[at:at + more]), at + more
    return (tag, at, at + length) if at + length <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence filled exactly by elements that begin like a private or public key's."""
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data) or len(data) < 32:
        return False
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _element(data[:outer[2]], at)
        if not inner:
            return False
        tags.append(inner[0])
        at = inner[2]
    if tags == [0x30, 0x04]:  # a password cipher and what it encrypted; with other algorithms it is a digest
        name = _element(data, _element(data, outer[1])[1])
        return name is not None and name[0] == 0x06 and data[name[1]:name[2]].startswith(PASSWORD_CIPHERS)
    # version and numbers or an octet string; or an algorithm and a bit string
    return len(tags) >= 2 and (tags[0] == 0x02 or tags[:2] == [0x30, 0x03])


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an SSH private key file, or a public key blob of length-prefixed fields."""
    if data.startswith(SSH_KEY):
        return True
    at = fields = 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4])
        if not fields and not data[at + 4:at + 4 + size].startswith((b"ssh-", b"ecdsa-", b"sk-")):
            return False
        at, fields = at + 4 + size, fields + 1
    return at == len(data) and fields >= 2


def is_key(data: bytes) -> bool:
    return is_der_key(data) or is_ssh_key(data)


def is_pem_key(headers: str | None, body: str) -> bool:
    """Whether a PEM block holds a key; an encrypted one without structure is known by its headers."""
    data = _decoded(re.sub(r"\\[rn]|\s", "", body))
    return is_key(data) or len(data) >= 32 and "ENCRYPTED" in (headers or "") and "DEK-Info:" in headers


def is_signed_header(text: str) -> bool:
    """Whether ``text`` is the encoded header of a signed web token."""
    try:
        header = json.loads(urlsafe_b64decode(text + "=" * (-len(text) % 4)))
    except (Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in character positions, by start and then by kind."""
    found: list[tuple[int, int, int]] = []
    text = text or ""
    folded = text.lower()
    if any(hint in folded for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if LONG_WORD.search(text):
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        if "eyJ" in text:
            found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_header(m[1])]
        found += [(m.start(), 4, m.end()) for m in BASE64.finditer(text) if is_key(_decoded(m[0]))]
        found += [(m.start(), 4, m.end()) for m in HEX_ANY.finditer(text) if is_key(unhexlify(m[0]))]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 4, m.end()) for m in PEM.finditer(text) if is_pem_key(m[2], m[3])]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(set(found))]


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``secrets``: kind, start and end (exclusive, in characters) of each secret.

    Kinds are ``assign``, ``access``, ``hex``, ``token`` (signed web tokens) and ``key`` (encoded keys).  Null and
    empty texts have none; a column of that name is replaced.
    """
    docs = docs.withColumn("secrets", F.array().cast(SPANS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text.as_py())] for text in batch[text_col]]
            columns = {c: batch[c] for c in batch.schema.names} | {"secrets": pa.array(found, batch["secrets"].type)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(scan, docs.schema)


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; overlapping ones by a single mask.  Documents
    without a secret, null texts included, stay as they are."""
    numbered, body = numbered_columns(docs, text_col)
    names = numbered.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = {}
            for i, value in enumerate(batch[body]):
                text = value.as_py()
                if found := merged(find_secrets(text)):
                    for _, start, stop in reversed(found):
                        text = text[:start] + mask + text[stop:]
                    masked[i] = text
            texts = with_texts(batch[body], masked)
            yield pa.RecordBatch.from_arrays([texts if c == body else batch[c] for c in names], names=names)

    return numbered.mapInArrow(replace, numbered.schema).toDF(*docs.columns)


def merged(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans in order, overlapping ones as one."""
    result: list[tuple[str, int, int]] = []
    for kind, start, end in found:
        if result and start < result[-1][2]:
            result[-1] = (result[-1][0], result[-1][1], max(end, result[-1][2]))
        else:
            result.append((kind, start, end))
    return result


def _digest_text(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the plain patterns, a digest of where they are, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda x: x["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_digest_text(plain).cast("binary"), 256).alias("base_sha256"),
                        _digest_text(F.col("secrets")).alias("spans"))
