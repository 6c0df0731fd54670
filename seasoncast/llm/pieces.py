"""Encode texts into SentencePiece BPE ids, and decode them, without merging symbol by symbol.

Merging gives every prefix of a word exactly one last token. A table of these
last tokens is filled from left to right: an automaton reports the vocabulary
pieces that end at each character, and a piece is the last token if it may
stand after the last token of the prefix before it. Two tokens may stand
together if merging their joined text gives back the two. The ids are then read
from the table backwards.

A piece holds word marks only at its start, so words are encoded one by one and
their ids kept for the next time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import table

MODEL = "piece_bpe_32k.model"
MARK = "▁"
#: Words kept with their ids in each worker, and the longest word kept.
KEPT_WORDS = 500_000
KEPT_LENGTH = 64


class WordTable(dict):
    """The encoded form of each word seen: its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, encode) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        out = b"".join(i.to_bytes(4, "little") for i in self._encode(word))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = out
        return out


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        self.automaton = ahocorasick.Automaton()
        for i in ids:
            piece = library.id_to_piece(i)
            surface = piece.replace(MARK, " ").encode()
            if library.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value], surface = i, bytes([value])
            elif library.is_control(i) or library.is_unknown(i):
                surface = b" \xe2\x81\x87 " if library.is_unknown(i) else b""
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.automaton.add_word(piece, piece)
            self.surfaces.append(surface)
        self.automaton.make_automaton()
        # A line break belongs to no piece, so a word ends there too.
        self.word = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n+" if not any("\n" in p for p in self.ids) else f"{MARK}+[^{MARK}]*")
        self.together = lru_cache(maxsize=250_000)(self._together)
        self.words = WordTable(self.encode_word)

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none is left. For short texts."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _together(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word: fill the table of last tokens, then read it backwards."""
        last: list[str | None] = ["", *[None] * len(word)]
        matches: list[list[str]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            matches[end].append(piece)
        for end, found in enumerate(matches, 1):
            for piece in found:
                before = last[end - len(piece)]
                if before is not None and self.together(before, piece):
                    last[end] = piece
                    break
            else:  # no piece holds this character: it stands alone, as bytes, and nothing merges across it
                last[end] = ""
        out: list[int] = []
        at = len(word)
        while at:
            if piece := last[at]:
                out.append(self.ids[piece])
                at -= len(piece)
            else:
                out += [self.bytes[b] for b in reversed(word[at - 1].encode())]
                at -= 1
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` with begin and end, as little-endian unsigned 32-bit integers."""
        marked = MARK + text.replace(" ", MARK) if text else ""
        body = b"".join(map(self.words.__getitem__, self.word.findall(marked)))
        return self.begin.to_bytes(4, "little") + body + self.end.to_bytes(4, "little")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        return b"".join(map(self.surfaces.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def model_bytes(folder: str | None = None) -> bytes:
    """The model file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every text and decode the ids again; one row for each row of ``docs``.

    Returns doc_id, n_tokens (begin and end included), the ids' and the decoded
    text's SHA-256 and, unless ``with_ids`` is false, the ids. A null text
    counts as empty, which has only begin and end. The model is read once and
    sent to the workers, so its file need not exist there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = []
                for text in part.column("text").to_pylist():
                    blob = codec.encode(text or "")
                    ids = memoryview(blob).cast("I").tolist()
                    rows.append((len(ids), sha256(blob).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest(), ids if with_ids else None))
                counts, of_ids, of_text, ids = zip(*rows)
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document under the model in TOKENIZER_DIR."""
    return encode_pieces(table(spark, root, "documents"), model_bytes(), with_ids=False)
