"""Finds credentials in texts: by their known forms, and by novelty.

Text next to a word such as "key" or "password" is mostly made of things said before:
identifiers, words, parts of the text around. A generated credential is not. Each candidate
string is therefore compressed by zstandard primed with common identifiers and the text
around the candidate; one that hardly shrinks is reported."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tessellate.llm.vectors import chunks

#: Known forms in order of report: pattern, the group that is measured, its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),  # no shorter run can count, and a run is never cut
}
NOVEL = "novel"
#: Words that an assignment form starts with; a text without one needs no search for it.
ASSIGNED = ("pass", "secret", "token", "api")
#: Words that make the string after them a candidate.
SENSITIVE = ("auth", "bearer", "cookie", "credential", "key", "pass", "private", "pwd", "secret", "session", "signature", "token")
CANDIDATE = re.compile(rf"""(?:{"|".join(SENSITIVE)})[A-Za-z0-9_-]{{0,64}}+(?![A-Za-z0-9_-])["']?[\x20\t]*[:=]?[\x20\t]*["'`]?([A-Za-z0-9+/_.=~-]{{16,}})""", re.I | re.A)
#: Common identifiers and fragments of code that are no credentials.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "access_token", "account", "application", "authentication",
    "authorization", "callback", "certificate", "changeme", "client_id", "client_secret", "config", "connection", "container", "content_type",
    "controller", "credentials", "database", "default", "development", "document", "environment", "example", "expires_in", "factory",
    "function", "generate", "getElementById", "handler", "hostname", "https://www.", "identifier", "implementation", "index.html",
    "instance", "interface", "localhost", "manager", "message", "method", "middleware", "None", "number", "object", "os.environ", "parameter",
    "password", "placeholder", "private_key", "process.env", "production", "property", "provider", "public_key", "readonly", "refresh_token",
    "register", "repository", "request", "resource", "response", "return", "service", "session", "settings", "signature", "string", "template",
    "timestamp", "undefined", "username", "validate", "variable", "version", "xxxxxxxxxxxxxxxx", "YOUR_API_KEY",
)
#: Characters on both sides of a candidate that prime the compressor.
AROUND = 2000
#: Share of a candidate's characters that must remain after compression.
NOVELTY = 0.8


def marginal_bytes(candidate: str, around: str, identifiers: Sequence[str] = IDENTIFIERS) -> int:
    """Bytes that ``candidate`` adds to what the compressor already knows."""
    known = ("\n".join(identifiers) + "\n" + around.replace(candidate, "")).encode()
    primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                      write_checksum=False, write_content_size=False, write_dict_id=False)
    return len(primed.compress(candidate.encode())) - len(primed.compress(b""))


def find_spans(text: str, identifiers: Sequence[str] = IDENTIFIERS) -> Iterator[tuple[int, int, int, str]]:
    """``start, order of kind, end, kind`` of every secret, in code points."""
    lower = text.lower()
    known = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        if kind == "assign" and not any(word in lower for word in ASSIGNED):
            continue
        known += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    yield from known
    if not any(word in lower for word in SENSITIVE):
        return
    known.sort()
    reach, i = 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span(1)
        while i < len(known) and known[i][0] < end:
            reach, i = max(reach, known[i][2]), i + 1
        if reach > start or not (re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1])):
            continue
        around = text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND]
        if marginal_bytes(m[1], around, identifiers) >= NOVELTY * len(m[1]):
            yield start, len(FORMS), end, NOVEL


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identifiers: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """``id_col`` and ``spans``, an array of ``kind, start, end`` (code points, end exclusive)
    by start, then by kind in the order of ``FORMS`` with novel strings last.

    Every row gives one row, repeated and null ids included; a null or empty text has no
    spans. A novel string that touches a known form is not reported again."""
    def run(batches):
        for batch in chunks(batches, 1000):
            spans = [[{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(find_spans(text or "", identifiers))]
                     for text in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, spans array<struct<kind:string,start:long,end:long>>")
