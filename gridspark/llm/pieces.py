"""SentencePiece encoding whose pieces know the bytes of the original text they came from."""
from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁".encode()  # stands for a space inside pieces
# Protobuf fields that switch off a model's own normaliser: no map, no first space, no trimming, no marks.
PLAIN = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"


def fields(message: bytes) -> dict[int, bytes | int]:
    """The last value of each field of a protobuf message that holds numbers, strings and messages."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value
    while at < len(message):
        key = number()
        found[key >> 3] = value = number()
        if key & 7 == 2:
            found[key >> 3] = message[at:at + value]
            at += value
    return found


class CharacterMap:
    """Rules that replace the longest matching beginning of the text, read from their compiled double-array trie."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.targets, self.pairs = compiled[4 + size:], {}

    def match(self, data: bytes, at: int = 0) -> tuple[int, int, int]:
        """(end of the longest source at ``at`` or 0, where its replacement lies, end of the bytes followed)."""
        units, node, best, target = self.units, 0, 0, 0
        node ^= self._below(units[0])
        while at < len(data):
            node ^= data[at]
            unit = units[node]
            if unit & 0x800000FF != data[at]:
                break
            node, at = node ^ self._below(unit), at + 1
            if unit >> 8 & 1:
                best, target = at, units[node] & 0x7FFFFFFF
        return best, target, at

    @staticmethod
    def _below(unit: int) -> int:
        return unit >> 10 << (unit >> 6 & 8)

    def _starts(self, first: str, after: str) -> bool:
        """Whether a rule may start at ``first`` when ``after`` follows."""
        size = len(first.encode())
        end, _, followed = self.match((first + after).encode())
        return end > 0 or followed > size

    def replace(self, text: str) -> tuple[bytes, np.ndarray]:
        """The mapped text and, for each of its bytes, the byte of ``text`` it comes from."""
        raw, here = text.encode(), set(zip(text, text[1:] + "\0"))
        for pair in here - self.pairs.keys():
            self.pairs[pair] = self._starts(*pair)
        firsts = {a for a, b in here if self.pairs[a, b]}
        if not firsts:
            return raw, np.arange(len(raw), dtype=np.int32)
        done, out, source = 0, [], []
        for m in re.finditer(b"|".join(sorted(re.escape(c.encode()) for c in firsts)), raw):
            at = m.start()
            if at < done:
                continue
            end, target, _ = self.match(raw, at)
            if end:
                new = self.targets[target:self.targets.index(b"\0", target)]
                out += [raw[done:at], new]
                source += [np.arange(done, at, dtype=np.int32), np.full(len(new), at, np.int32)]
                done = end
        return b"".join([*out, raw[done:]]), np.concatenate([*source, np.arange(done, len(raw), dtype=np.int32)])


class Encoder:
    """Normalises texts itself and leaves only the choice of pieces to the model."""

    def __init__(self, path: str):
        import sentencepiece
        with open(path, "rb") as f:
            model = f.read()
        spec = fields(sentencepiece.SentencePieceNormalizer(model_proto=model).serialized_normalizer_spec())
        self.map = CharacterMap(spec[2]) if spec.get(2) else None
        self.first, self.trim, self.mark = spec.get(3, 1), spec.get(4, 1), MARK if spec.get(5, 1) else b" "
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model + PLAIN)
        ids = range(self.pieces.get_piece_size())
        self.sizes = np.array([1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).encode()) for i in ids], np.int64)
        self.end, self.unknown, self.known = self.pieces.eos_id(), self.pieces.unk_id(), {}
        # Unless a piece goes on into the next word, each word has the same pieces in every text.
        self.word = re.compile("(?s).+" if any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in ids) else "▁+[^▁]*|[^▁]+")

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the pieces spell it, and the original byte of each of its bytes."""
        data, source = self.map.replace(text) if self.map else (text.encode(), np.arange(len(text.encode()), dtype=np.int32))
        if not text:
            return data, source
        space = np.frombuffer(data, np.uint8) == 32
        if self.trim:
            keep = ~space | np.r_[False, ~space][:-1]  # one space of a run, none at the start
            data, source, space = np.frombuffer(data, np.uint8)[keep].tobytes(), source[keep], space[keep]
        data, source = data.replace(b" ", self.mark), np.repeat(source, np.where(space, len(self.mark), 1))
        if self.first:
            data, source = self.mark + data, np.r_[np.zeros(len(self.mark), np.int32), source]
        size = len(data)
        while self.trim and data.endswith(self.mark, 0, size):
            size -= len(self.mark)
        return data[:size], source[:size]

    def _ids(self, texts: list[str], most: int = 500_000) -> list[np.ndarray]:
        """The pieces of normalised texts; each distinct word is cut once."""
        words = [self.word.findall(t) for t in texts]
        if len(self.known) > most:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, (array("i", ids).tobytes() for ids in self.pieces.encode(new, num_threads=1))))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in words]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids with the end id, and bounds: piece k covers the bytes from bounds[k] to bounds[k + 1]."""
        normal = [self.normalise(t) for t in texts]
        spelled, out = [data.decode() for data, _ in normal], []
        for text, shown, (data, source), ids in zip(texts, spelled, normal, self._ids(spelled)):
            sizes = self.sizes[ids]
            if (ids == self.unknown).any():  # an unknown piece is as long as the text it stands for
                ids = np.array(self.pieces.encode(shown), np.int32)
                sizes = np.where(ids == self.unknown, [len(n.encode()) for n in self.pieces.encode(shown, out_type=str)], self.sizes[ids])
            size = len(text.encode())
            bounds = np.r_[0, np.r_[source, size][np.cumsum(sizes)], size]
            bounds[-2] = size  # what was trimmed at the end belongs to the last piece
            out.append((np.r_[ids, self.end].astype(np.int32), bounds.astype(np.int32)))
        return out


def encode_pieces(docs: DataFrame, model: str, at_once: int = 256) -> DataFrame:
    """doc_id, ids (the end id last) and bounds for every row of ``docs``.

    Texts are normalised by longest-prefix replacement through the model's
    character map, then cut into pieces. Piece k stands for the bytes
    ``bounds[k]`` to ``bounds[k + 1]`` of the original UTF-8 text: the pieces
    cover it without gaps, and the end id covers nothing. Of several pieces
    made from one replaced stretch, the last has its bytes. Null texts are
    empty; they and empty texts are a lone end id. ``model`` is a path that
    every executor can open.
    """
    def run(batches):
        coder = Encoder(model)
        for b in batches:
            for k in range(0, b.num_rows, at_once):
                part = b.slice(k, at_once)
                ids, bounds = zip(*coder.encode([t or "" for t in part["text"].to_pylist()]))
                lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate(x))) for x in (ids, bounds)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *lists], ["doc_id", "ids", "bounds"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, bounds array<int>")


def decode_pieces(rows: DataFrame, model: str, at_once: int = 256) -> DataFrame:
    """doc_id, ids and the text that the ids stand for; null ids are an empty text."""
    def run(batches):
        import sentencepiece
        coder = sentencepiece.SentencePieceProcessor(model_file=model)
        for b in batches:
            for k in range(0, b.num_rows, at_once):
                part = b.slice(k, at_once)
                flat, ends = part["ids"].flatten().to_numpy(), np.cumsum(part["ids"].value_lengths().fill_null(0).to_numpy())
                texts = coder.decode([x.tolist() for x in np.split(flat, ends[:-1])], num_threads=1)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return rows.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
