"""Packing tokenized documents into training sequences under several limits at once."""
from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, loss_tokens long"

# Lower-case words of Latin letters: the tokenizer takes each of them whole.
LATIN = range(0xDF, 0x250)
PLAIN = re.compile(f"[a-z{chr(LATIN[0])}-\u00f6\u00f8-{chr(LATIN[-1])}]+")


class WordCache:
    """Little-endian ids of whole texts; each distinct word is tokenized once."""

    def __init__(self, path: str, most: int = 300_000):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.most, self.known = Tokenizer.from_file(path), most, {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in LATIN}
        self.stops = {c: self._whole([c])[0] for c in ".,"}

    def _whole(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Plain words, a full stop or comma behind them or not, go straight to the merges; others take the whole way."""
        merges, other = self.tokenizer.model.tokenize, []
        for w in words:
            s = w.decode().lower()
            stop = self.stops.get(s[-1], b"")
            s = s[:-1] if stop else s
            if PLAIN.fullmatch(s):
                self.known[w] = array("I", [t.id for t in merges(s if s.isascii() else s.translate(self.letters))]).tobytes() + stop
            else:
                other.append(w)
        self.known.update(zip(other, self._whole([w.decode() for w in other])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        # The tokenizer ignores case, so fewer distinct words give the same ids;
        # only texts that may hold its control strings keep their case, and those with accents
        # of their own: some compose with a small letter only.
        split = [(t if b"<|" in t or b"\xcc" in t or b"\xcd" in t else t.lower()).split() for t in ((t or "").encode() for t in texts)]
        if len(self.known) > self.most:
            self.known.clear()
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def fill_sequences(items: list[tuple[int, int]], limits: tuple[int, int, int]):
    """Yield sequences as lists of (item, start, length).

    ``items`` are (tokens, loss tokens still to place); ``limits`` bound tokens,
    segments and loss-bearing tokens. The example whose needs have the largest
    dot product with the room left goes next; one that doesn't fit is cut.
    """
    need = np.array([(n, 1, m) for n, m in items], float).reshape(-1, 3) / limits
    size, loss = np.array([i[0] for i in items]), np.array([i[1] for i in items])
    placed = np.zeros(len(items), int)
    live = np.arange(len(items))
    while len(live):
        room, made = np.array(limits), []
        while len(live) and (room > 0).all():
            pick = int(np.argmax(np.minimum(need[live], room / limits) @ (room / limits)))
            k = live[pick]
            # The tokens before the loss-bearing ones come first in an example.
            quiet = max(0, size[k] - loss[k] - placed[k])
            n = int(min(size[k] - placed[k], room[0], quiet + room[2]))
            made.append((int(k), int(placed[k]), n))
            placed[k] += n
            room = room - (n, 1, max(0, n - quiet))
            if placed[k] == size[k]:
                live = np.delete(live, pick)
            else:
                need[k] = np.array([size[k] - placed[k], 1, min(loss[k], size[k] - placed[k])]) / limits
        yield made


def pack_documents(docs: DataFrame, tokenizer: str, limits: tuple[int, int, int] = (4096, 4096, 4096), end_id: int = 2, pool: int = 512, prompt: str | None = None) -> DataFrame:
    """Pieces of every document with their sequence and offset; ids are little-endian 32-bit.

    ``limits`` bound a sequence's tokens, segments and loss-bearing tokens; it
    is closed as soon as it reaches one of them. The text in the column
    ``prompt``, if named, comes first in a document and bears no loss;
    ``loss_tokens`` counts the others of a piece. Each task packs its own rows,
    ``pool`` documents at a time. What a task has left at the end is split into
    sequences whose lengths are powers of two, which need no padding. Null and
    empty texts are a lone end id.
    """
    def pack(batches):
        cache, serial = WordCache(tokenizer), TaskContext.get().partitionId() << 36
        held: list[tuple] = []  # doc_id, ids not placed yet, tokens placed, all tokens, tokens without loss

        def rows(sequences):
            nonlocal serial
            out = []
            for made in sequences:
                offset = 0
                for (d, ids, first, total, quiet), s, n in made:
                    out.append((d, first + s, n, total, serial, offset, ids[4 * s:4 * (s + n)], n - max(0, min(n, quiet - first - s))))
                    offset += n
                serial += 1
            kinds = [pa.binary() if c.endswith("binary") else pa.int64() for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([r[j] for r in out], k) for j, k in enumerate(kinds)], [c.split()[0] for c in PIECES.split(", ")])

        def room(sequence):
            loss = sum(n - max(0, min(n, h[4] - h[2] - s)) for h, s, n in sequence)
            return min(limits[0] - sum(n for _, _, n in sequence), limits[1] - len(sequence), limits[2] - loss)

        def packed(last):
            nonlocal held
            needs = [(len(h[1]) // 4, h[3] - max(h[2], h[4])) for h in held]
            full = [[(held[k], s, n) for k, s, n in q] for q in fill_sequences(needs, limits)]
            rest = full.pop() if full and room(full[-1]) > 0 else []  # only the last can have room left
            if not last:
                held = [(d, ids[4 * s:4 * (s + n)], first + s, total, quiet) for (d, ids, first, total, quiet), s, n in rest]
                return full
            size = sum(n for _, _, n in rest)
            while size:
                wanted, q = 1 << (size.bit_length() - 1), []
                size -= wanted
                while wanted:
                    h, s, n = rest.pop()
                    q.append((h, s, min(n, wanted)))
                    if n > wanted:
                        rest.append((h, s + wanted, n - wanted))
                    wanted -= q[-1][2]
                full.append(q)
            return full

        for b in batches:
            for i in range(0, b.num_rows, pool):
                part = b.slice(i, pool)
                before = cache.encode(part["prompt"].to_pylist())
                for d, p, x in zip(part["doc_id"].to_pylist(), before, cache.encode(part["text"].to_pylist())):
                    x = p + x + end_id.to_bytes(4, "little")
                    held.append((d, x, 0, len(x) // 4, len(p) // 4))
                yield rows(packed(False))
        yield rows(packed(True))
    quiet = F.lit(None).cast("string") if prompt is None else F.col(prompt)
    return docs.select("doc_id", "text", quiet.alias("prompt")).mapInArrow(pack, PIECES)
