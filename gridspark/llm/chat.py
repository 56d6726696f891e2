"""Chat formatting at token level: reserved ids mark turns, content never does."""
from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "</s>"
# Control strings of this template and of the common instruction format.
CONTROL = re.compile(r"(<|\[)(\\*)(?=\|turn\|>|\|body\|>|\|endoftext\|>|/?s>|/?INST\])")
TURNS = "conv_id long, turn long, role string, text string, ids array<int>, loss array<boolean>, formatted string"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)", 1), r"\1\2", text)


def format_turns(rows: DataFrame, tokenizer: str) -> DataFrame:
    """One formatted row per turn: ids, loss mask and rendered text.

    Role and text are encoded separately and spliced between three reserved
    ids just beyond the vocabulary. Loss lies on an assistant's text and its end
    mark; the mask is the running sum of segment borders. Null roles and texts are empty.
    """
    def build(batches):
        from tokenizers import Tokenizer
        coder = Tokenizer.from_file(tokenizer)
        coder.encode_special_tokens = True
        first = coder.get_vocab_size()
        for b in batches:
            roles, texts = ([escape(x or "") for x in b[c].to_pylist()] for c in ("role", "text"))
            if not texts:
                continue
            names = {r: coder.encode(r, add_special_tokens=False).ids for r in set(roles)}
            ids, loss = [], []
            for role, e in zip(roles, coder.encode_batch(texts, add_special_tokens=False)):
                ids.append(np.array([first, *names[role], first + 1, *e.ids, first + 2], np.int32))
                border = np.zeros(len(ids[-1]), np.int8)
                border[len(names[role]) + 2] = role == "assistant"
                loss.append(np.cumsum(border).astype(bool))
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (ids, loss)]
            shown = [f"{TURN}{r}{BODY}{t}{END}" for r, t in zip(roles, texts)]
            yield pa.RecordBatch.from_arrays([b["conv_id"], b["turn"], b["role"], b["text"], *lists, pa.array(shown, pa.string())], [c.split()[0] for c in TURNS.split(", ")])
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(build, TURNS)


def read_back(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of each conversation, decoded from its ids and loss mask.

    Rows stream through in order of turn (then role and text), so a task holds
    one batch and three running digests, however long a conversation is.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches):
        import hashlib

        from tokenizers import Tokenizer
        coder = Tokenizer.from_file(tokenizer)
        first = coder.get_vocab_size()
        now, state = None, None

        def row():
            cells = [now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
            return pa.RecordBatch.from_arrays([pa.array([c]) if c is not None else pa.array([c], pa.int64()) for c in cells], [c.split()[0] for c in schema.split(", ")])
        for b in batches:
            roles: dict[bytes, str] = {}
            ends = np.cumsum(pc.list_value_length(b["ids"]).to_numpy())[:-1]
            turns = np.split(b["ids"].flatten().to_numpy(), ends)
            masks = np.split(b["loss"].flatten().to_numpy(zero_copy_only=False), ends)
            bodies = [int(np.argmax(ids == first + 1)) for ids in turns] if b.num_rows else []
            texts = coder.decode_batch([ids[k + 1:-1].tolist() for ids, k in zip(turns, bodies)], skip_special_tokens=False)
            for conv, ids, loss, body, text, shown in zip(b["conv_id"].to_pylist(), turns, masks, bodies, texts, pc.utf8_length(b["formatted"]).to_pylist()):
                if state is None or conv != now:
                    if state is not None:
                        yield row()
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                if (name := ids[1:body].tobytes()) not in roles:
                    roles[name] = unescape(coder.decode(ids[1:body].tolist(), skip_special_tokens=False))
                role, text, marked = roles[name], unescape(text), ids[loss & (ids < first)]
                # The mask mostly covers a whole text or nothing; only other spans are decoded on their own.
                whole = np.array_equal(marked, ids[body + 1:-1])
                taught = text if whole else unescape(coder.decode(marked.tolist(), skip_special_tokens=False)) if len(marked) else ""
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(taught)
                state[3].update(taught.encode())
                state[4] += shown
        if state is not None:
            yield row()
    order = ["conv_id", "turn", "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "ids", "loss", "formatted").mapInArrow(digest, schema)
