"""Find passwords, access keys and other secrets in texts.

Three patterns find what has the form of a secret. For the rest, form says little: a
secret is a string that nothing else predicts. Each long string that follows a word
such as ``bearer`` or ``private`` is therefore compressed together with the text
around it, by a compressor that already knows the identifiers most documents use.
What the string adds in bytes is its novelty. Names, paths and words add little; a
string that takes nearly as many bytes as it has characters is reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import stage

# Kinds of findings, in the order in which those with one start are listed.
ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")
PATTERNS = (
    (ASSIGN, re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    (ACCESS, re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    (HEX, re.compile(r"([0-9a-f]{24,})"), 24),
)
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Words after which a secret may follow on the same line, at most so many characters later.
SENSITIVE = (*ASSIGNED, "passphrase", "api-key", "access_key", "private", "credential", "bearer", "authorization", "signature")
AFTER = re.compile("(?ai)" + "|".join(SENSITIVE))
REACH = 80
STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
REST = re.compile(r"[A-Za-z0-9+/_-]*")
AROUND = 300
# Bytes that each character of a string must add to count as novel.
NOVELTY = 0.8
IDENTIFIER = re.compile(r"[A-Za-z]{2,}(?:_[A-Za-z]{2,})+|[a-z]{2,}(?:[A-Z][a-z]+)+")
CAMEL_CASE = re.compile("[a-z][A-Z]")
# Most frequent identifiers that the compressor knows, each from several documents.
KNOWN_IDENTIFIERS = 5_000
LEAST_DOCUMENTS = 5

SPAN = "struct<kind:string,start:bigint,end:bigint>"
FOUND = f"key bigint, spans array<{SPAN}>, strings array<struct<start:bigint,end:bigint,text:string,around:string>>, identifiers array<string>"


def scan_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", known: int = KNOWN_IDENTIFIERS) -> DataFrame:
    """One row per document: ``key`` and its ``spans`` (``kind``, ``start``, ``end`` in characters), in order.

    Kinds are ``assign`` (a name such as password with its value), ``access`` (access
    key ids), ``hex`` (long hexadecimal strings) and ``novel`` (strings that the text
    around them and the ``known`` most frequent identifiers of all documents do not
    explain). Novel strings never overlap the others. A NULL or empty text has no
    spans; repeated rows are judged alike.
    """
    found = stage(docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(_search, FOUND), "secret-candidates")
    counts = found.select(F.explode("identifiers").alias("name")).groupBy("name").count().where(F.col("count") >= LEAST_DOCUMENTS)
    common = [r.name for r in counts.orderBy(F.desc("count"), "name").limit(known).collect()]
    return found.drop("identifiers").mapInArrow(lambda b: _judge(b, common), f"key bigint, spans array<{SPAN}>").withColumnRenamed("key", key)


def _mentions(text: str, words: tuple[str, ...]) -> bool:
    """Whether any of the words occurs, in either case. Most texts need no further search for them."""
    lowered = text.lower()
    return any(word in lowered for word in words)


def patterned(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all that has the form of a secret, in order."""
    found = []
    for kind, (name, pattern, least) in enumerate(PATTERNS):
        if name == ASSIGN and not _mentions(text, ASSIGNED):
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[1]) >= least]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def candidates(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, str]]:
    """Long strings after sensitive words, outside the spans ``taken``, each with the text around it."""
    if not _mentions(text, SENSITIVE):
        return
    done = 0
    for word in AFTER.finditer(text):
        at = REST.match(text, word.end()).end()
        limit = text.find("\n", at, at + REACH)
        limit = at + REACH if limit < 0 else limit
        at = max(at, done)
        while (start := STRING.search(text, at, limit + 16)) and start.start() <= limit:
            string = STRING.match(text, start.start())
            at = done = string.end()
            if not any(a < string.end() and string.start() < b for a, b, _ in taken):
                # Another copy of the string nearby would explain it away.
                around = text[max(0, string.start() - AROUND) : string.start()] + text[string.end() : string.end() + AROUND]
                yield string.start(), string.end(), string[0], around.replace(string[0], "")


def novelty(identifiers: list[str]) -> Callable[[str, str], float]:
    """A measure of how many bytes each character of a string adds to the text around it."""
    known = zstandard.ZstdCompressionDict("\n".join(reversed(identifiers)).encode(), zstandard.DICT_TYPE_RAWCONTENT) if identifiers else None
    compress = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False).compress

    def measure(string: str, around: str) -> float:
        if string.isupper():  # capitals throughout say no more than small letters
            string = string.lower()
        return (len(compress((around + string).encode())) - len(compress(around.encode()))) / len(string)

    return measure


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, spans, strings, identifiers = batch["key"], [], [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            found = patterned(text)
            spans.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
            strings.append([dict(zip(("start", "end", "text", "around"), c, strict=True)) for c in candidates(text, found)])
            identifiers.append(list(set(IDENTIFIER.findall(text))) if "_" in text or CAMEL_CASE.search(text) else [])
        string = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string()), ("around", pa.string())])
        columns = [keys, pa.array(spans, _SPANS), pa.array(strings, pa.list_(string)), pa.array(identifiers, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "spans", "strings", "identifiers"])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _judge(batches: Iterator[pa.RecordBatch], identifiers: list[str]) -> Iterator[pa.RecordBatch]:
    measure = novelty(identifiers)
    for batch in batches:
        spans = []
        for found, strings in zip(batch["spans"].to_pylist(), batch["strings"].to_pylist(), strict=True):
            novel = [{"kind": NOVEL, "start": s["start"], "end": s["end"]} for s in strings if measure(s["text"], s["around"]) >= NOVELTY]
            spans.append(sorted(found + novel, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(spans, _SPANS)], ["key", "spans"])
