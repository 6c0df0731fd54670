"""Find credentials in texts: known forms by pattern, unknown ones by a battery of randomness tests.

Three patterns cover assignments (``password = ...``), access key ids and long
hexadecimal strings. Any other long string of key characters is a candidate.
Its encoding is inferred from the characters it uses, and it must look like
uniform draws from that alphabet in three tests: chi-squared uniformity, runs
above and below the middle, and serial correlation.

Passing those tests means little for a short string. So each candidate also
gets the chance that ordinary writing repeats its characters as rarely as the
candidate does, which falls with length. Candidates are accepted by the
Benjamini-Hochberg rule on that chance, within classes of similar length over
the whole corpus. Only a histogram of those chances reaches the driver.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
KEYWORDS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

#: Shortest string of key characters that the randomness tests look at.
MIN_LENGTH = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % MIN_LENGTH)
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the smallest alphabet to the largest. The last number is the
#: chance that two characters of ordinary writing in that alphabet are equal:
#: decimal numbers for hex, words joined with capitals (OutOfBoundsException)
#: for letters of both cases, natural-language words for the others.
ENCODINGS = (
    (DIGITS + "abcdef", 0.1),
    (DIGITS + "ABCDEF", 0.1),
    (LOWER, 0.065),
    (UPPER, 0.065),
    (UPPER + "234567", 0.065),
    (LOWER + DIGITS, 0.065),
    (UPPER + DIGITS, 0.065),
    (UPPER + LOWER, 0.045),
    (UPPER + LOWER + DIGITS, 0.065),
    (UPPER + LOWER + DIGITS + "+/", 0.065),
    (UPPER + LOWER + DIGITS + "-_", 0.065),
)
#: Least chance, in each randomness test, of a deviation as large as a candidate's.
MIN_CHANCE = 0.001
FALSE_DISCOVERIES = 0.01
#: Chances are counted in steps of a tenth of a power of ten.
STEPS = 10
LAST_STEP = 3000


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three known forms, in that order."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if LONG_HEX.search(text):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(spans)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chance_in_writing(token: str) -> float | None:
    """The chance that ordinary writing looks as random as ``token``; None if it is not random.

    A string that holds only digits is taken as a number.
    """
    body = token.rstrip("=")
    found = next(((a, c) for a, c in ENCODINGS if set(body) <= set(a)), None)
    if found is None or body.isdigit():
        return None
    alphabet, equal = found
    n, k = len(body), len(alphabet)
    pairs = sum(c * (c - 1) for c in Counter(body).values())
    chi_squared = k * (pairs + n) / n - n
    values = np.array([alphabet.index(c) for c in body])
    high = values >= k // 2
    above = int(high.sum())
    if not 0 < above < n:
        return None
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * above * (n - above) / n
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum())
    tests = (
        (chi_squared - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n),
        (runs - mean) / math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9)),
        serial * math.sqrt(n),
    )
    if min(map(_two_sided, tests)) < MIN_CHANCE:
        return None
    all_pairs = n * (n - 1)
    z = (pairs - all_pairs * equal) / math.sqrt(2 * all_pairs * equal * (1 - equal))
    return 0.5 * math.erfc(-z / math.sqrt(2))


def length_class(n: int) -> int:
    """Strings are compared with others of the same power of two in length."""
    return n.bit_length()


def _step(chance: float) -> int:
    return min(LAST_STEP, int(-math.log10(max(chance, 1e-300)) * STEPS))


def candidates(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length class, step of its chance) of the strings that look random."""
    for m in CANDIDATE.finditer(text):
        if (chance := chance_in_writing(m[0])) is not None:
            yield m.start(), m.end(), length_class(len(m[0])), _step(chance)


def learn_thresholds(docs: DataFrame, text_col: str = "text") -> dict[int, int]:
    """For each length class, the least step at which false discoveries stay under their share.

    The tests' number in a class is that of all its candidates in ``docs``.
    Classes in which nothing can be accepted are missing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update((kind, step) for _, _, kind, step in candidates(text or ""))
        rows = [{"kind": k, "step": s, "n": n} for (k, s), n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("kind", pa.int32()), ("step", pa.int32()), ("n", pa.int64())]))

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "kind int, step int, n long")
    steps: dict[int, Counter] = {}
    for row in counted.groupBy("kind", "step").agg(F.sum("n").alias("n")).collect():
        steps.setdefault(row.kind, Counter())[row.step] = row.n
    out = {}
    for kind, counts in steps.items():
        total, rank = sum(counts.values()), 0
        for step in sorted(counts, reverse=True):
            rank += counts[step]
            if 10 ** (-step / STEPS) <= FALSE_DISCOVERIES * rank / total:
                out[kind] = step
    return out


def secret_spans(text: str, thresholds: dict[int, int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The known forms, and these together with the accepted random strings that touch none of them."""
    known = known_spans(text)
    random = [(s, 3, e) for s, e, kind, step in candidates(text) if step >= thresholds.get(kind, LAST_STEP + 1) and not any(s < b and a < e for a, _, b in known)]
    return known, sorted(known + random)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, thresholds: dict[int, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: how many known forms it has, and where all secrets are.

    Spans are ``kind:start:end`` in characters, end exclusive. Null and empty
    texts have none. Repeated rows get repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                known, spans = secret_spans(text or "", thresholds)
                kinds = [kind for _, kind, _ in known]
                rows.append((*(kinds.count(k) for k in range(3)), sha256(_written(known).encode()).hexdigest(), _written(spans)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: str, thresholds: dict[int, int]) -> str:
    """``text`` with each secret (touching ones as one) replaced by a mark."""
    parts, at = [], 0
    for start, _, end in secret_spans(text, thresholds)[1]:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, thresholds: dict[int, int]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; other columns and null texts stay."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else masked(t, thresholds) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Scan every document for secrets."""
    docs = table(spark, root, "documents")
    return scan_secrets(docs, learn_thresholds(docs))
