"""Encoding and decoding with a sentencepiece BPE model by a table of last tokens."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.packing import vocabulary_file
from tablekit.session import read_table

SPACE = "▁"
_CACHED = 400_000


class PieceCodec:
    """Encodes text into the ids that merging pieces by score would give, and back.

    Merging never crosses the border between two tokens of its own result.  So a list of
    tokens is the result exactly if each two neighbours, merged on their own, stay as
    they are; and each prefix of a text has exactly one last token that is compatible with
    the last token of the prefix before it.  An automaton names the pieces ending at each
    position, the table keeps the compatible one, and the ids are read off backwards.
    """

    def __init__(self, model: bytes) -> None:
        import ahocorasick
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        self.surface = [b""] * size
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte = [processor.unk_id()] * 256
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.surface[i] = bytes([int(piece[3:5], 16)])
            elif processor.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
            elif not processor.is_control(i):
                self.surface[i] = piece.replace(SPACE, " ").encode()
                self.score[piece], self.ids[piece] = processor.get_score(i), i
        inner = {c for piece in self.ids if len(piece) > 1 for c in piece}
        self.joined = {a + b for piece in self.ids for a, b in zip(piece, piece[1:], strict=False)}
        self.automaton = ahocorasick.Automaton()
        for piece in inner.union(self.ids):
            if len(piece) == 1 or self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        # Characters of longer pieces can merge with neighbours; any other stands alone.
        # Letters and other characters are kept apart where no piece has both.
        inner.discard(SPACE)
        kinds = [{c for c in inner if c.isalpha()}, {c for c in inner if not c.isalpha()}]
        if any(pair[0] != SPACE and pair[0].isalpha() != pair[1].isalpha() for pair in self.joined):
            kinds = [inner]
        runs = [f"[{''.join(map(re.escape, sorted(k)))}]+" for k in kinds if k]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            runs = [f"(?:{SPACE}|{'|'.join(runs)})+"]
        self.units = re.compile("|".join([*(f"{SPACE}*{run}" for run in runs), f"{SPACE}+", "."]), re.DOTALL)
        self.spaced = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by highest score, the leftmost first, until no piece results."""
        parts, score = list(text), self.score.get
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = score(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens next to each other stay apart when merged on their own."""
        left, right = pair
        if len(self.pairs) > _CACHED:
            self.pairs.clear()
        apart = left[-1] + right[0] not in self.joined or self.merged(left + right) == [left, right]
        self.pairs[pair] = apart
        return apart

    def tokens(self, unit: str) -> list[str]:
        """The tokens of a text, from the table of each prefix's last token."""
        if len(unit) == 1:
            return [unit]
        last: list[str | None] = [None] * (len(unit) + 1)
        pairs = self.pairs
        for end, (piece, size) in self.automaton.iter(unit):
            end += 1
            if last[end] is None:
                if end == size:
                    last[end] = piece
                elif (before := last[end - size]) is not None:
                    pair = (before, piece)
                    apart = pairs.get(pair)
                    if apart or apart is None and self.compatible(pair):
                        last[end] = piece
        found, at = [], len(unit)
        while at:
            piece = last[at]
            found.append(piece)
            at -= len(piece)
        return found[::-1]

    def unit_ids(self, unit: str) -> bytes:
        """Ids of a stretch of text that merges with nothing around it, four bytes each."""
        found: list[int] = []
        for piece in self.tokens(unit):
            own = self.ids.get(piece)
            if own is None:
                found.extend(self.byte[b] for b in piece.encode())
            else:
                found.append(own)
        if len(self.known) > _CACHED:
            self.known.clear()
        packed = self.known[unit] = array("I", found).tobytes()
        return packed

    def stretch_ids(self, marked: str) -> bytes:
        """Ids of a text whose spaces are marked."""
        known, fresh = self.known, self.unit_ids
        return b"".join([known.get(u) or fresh(u) for u in self.units.findall(marked)])

    def word_ids(self, word: str) -> bytes:
        """Ids of a space and what follows it up to the next space."""
        if len(self.words) > _CACHED:
            self.words.clear()
        packed = self.words[word] = self.stretch_ids(SPACE + word)
        return packed

    def encode(self, text: str) -> bytes:
        """All ids of a text, begin and end included, as little-endian 32-bit integers."""
        if not text:
            parts = []
        elif self.spaced or "  " in text or text[0] == " " or SPACE in text:
            parts = [self.stretch_ids(SPACE + text.replace(" ", SPACE))]
        else:
            words, fresh = self.words, self.word_ids
            parts = [words.get(w) or fresh(w) for w in text.split(" ")]
        first, last = (array("I", [i]).tobytes() for i in (self.begin, self.end))
        return b"".join([first, *parts, last])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space that encoding puts first."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.decode(errors="replace").removeprefix(" ")


def round_trip(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with begin and end ids, and decode the ids again.

    Returns (id, n_tokens, ids, decoded), ids as little-endian 32-bit integers.  A null text
    counts as empty and has the begin and end ids only.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                ids = [codec.encode(x.as_py() or "") for x in part.column(1)]
                decoded = [codec.decode(x) for x in ids]
                sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.record_batch(
                    [part.column(0), sizes, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["id", "n_tokens", "ids", "decoded"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"id {kind}, n_tokens long, ids binary, decoded string"
    )


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    found = round_trip(read_table(spark, folder, "documents"), model_path or vocabulary_file("piece_bpe_32k.model"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
