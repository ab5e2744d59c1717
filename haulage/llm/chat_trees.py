"""Chats formatted for training as prefix trees.

Conversations that start with the same turns share them. A packed sample holds
the token ids of several conversations' turns depth first, each shared turn once.
Every turn (a segment of the sample's tokens) has the position id of its first
token, counted along its conversation, the intervals of its ancestors, to which
attention from it is open, and the tokens on which loss is taken: the text of
an assistant's turn. Heads, texts and ends of turns are encoded one by one, so
that a turn has the same tokens wherever it stands and no token crosses a mask.

The template marks a turn as ``<|im_start|>role``, a new line, the text and
``<|im_end|>``. Control strings inside texts are escaped with a backslash after
``<``, reversibly, so that no text can open or end a turn.

Range partitioning by the turns' hashes brings shared beginnings together and
splits a beginning that many conversations share at later turns. A sample is
closed when full; the next one repeats the turns it needs. Defined results: turns
are ordered by number, then role and text, repeated ones stay; a null role or
text is empty; the rows without a ``conv_id`` are one conversation. One conversation's turns are put together in one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.merge_rounds import MergeRounds, vocabulary_file
from haulage.llm.storage import SharedFile, built, small_batches

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
IN_ROLE = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}
OF_ROLE = {value: key for key, value in IN_ROLE.items()}
INTERVALS = "array<struct<start: int, end: int>>"
SAMPLES = (f"tokens array<int>, segments array<struct<start: int, end: int, position: int, loss_start: int, "
           f"loss_end: int, ancestors: {INTERVALS}>>, conversations array<struct<conv_id: long, segment: int>>")


def turn_tokens(vocabulary: bytes) -> MergeRounds:
    """The vocabulary with its special tokens' names as ordinary text, as turns may quote them."""
    return MergeRounds(vocabulary, special=False)


def escaped(text: str) -> str:
    return text.replace("<\\", "<\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return text.replace("<\\|", "<|").replace("<\\\\", "<\\")


def formatted(role: str, text: str) -> tuple[str, str, str]:
    """Head, text and end of a turn by the template."""
    return f"{START}{re.sub(r'[|\n\\]', lambda m: IN_ROLE[m[0]], role)}\n", escaped(text), END


def turns_of(chat: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(re.sub(r"\\[\\np]", lambda m: OF_ROLE[m[0]], role), unescaped(text)) for role, text in TURN.findall(chat)]


class Sample:
    """One packed sample under construction; conversations must come in the order of their turns."""

    def __init__(self) -> None:
        self.pieces: list[str] = []  # three of each turn
        self.size = 0
        self.turns: list[tuple[int | None, bool]] = []  # the turn above each, and whether it takes loss
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns above the next one, with their segments

    def add(self, key: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.path[-1][1] if self.path else None
            self.path.append(((role, text), len(self.turns)))
            self.turns.append((above, role == "assistant"))
            pieces = formatted(role, text)
            self.pieces += pieces
            self.size += sum(map(len, pieces))
        self.conversations.append({"conv_id": key, "segment": self.path[-1][1]})

    def row(self, vocabulary: MergeRounds) -> dict:
        tokens, lengths = vocabulary.encode(self.pieces)
        ends = np.cumsum(lengths).reshape(-1, 3).tolist()
        segments: list[dict] = []
        for (above, loss), (head_end, text_end, end) in zip(self.turns, ends):
            ancestors, position = [], 0
            if above is not None:
                last = segments[above]
                ancestors, position = list(last["ancestors"]), last["position"] + last["end"] - last["start"]
                if ancestors and ancestors[-1]["end"] == last["start"]:
                    ancestors[-1] = {"start": ancestors[-1]["start"], "end": last["end"]}
                else:
                    ancestors.append({"start": last["start"], "end": last["end"]})
            segments.append({"start": segments[-1]["end"] if segments else 0, "end": end, "position": position,
                             "loss_start": head_end if loss else None, "loss_end": text_end if loss else None,
                             "ancestors": ancestors})
        return {"tokens": tokens, "segments": segments, "conversations": self.conversations}


def packed_samples(chats: DataFrame, vocabulary: SharedFile, most_chars: int = 200_000, most_chats: int = 2_000) -> DataFrame:
    """Samples of (conv_id, turn, role, text) rows: tokens, segments and the last segment of each conversation.

    A sample takes no further conversation once it has ``most_chars`` characters or ``most_chats`` conversations.
    """
    small_batches(chats.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (chats.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))

    def pack(batches):
        sample, encoder = Sample(), built(turn_tokens, vocabulary)
        for batch in batches:
            for key, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sample.size >= most_chars or len(sample.conversations) >= most_chats:
                    yield pa.RecordBatch.from_pylist([sample.row(encoder)], schema)
                    sample = Sample()
                sample.add(key, [(t["role"], t["text"]) for t in turns])
        if sample.conversations:
            yield pa.RecordBatch.from_pylist([sample.row(encoder)], schema)

    interval = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([
        ("tokens", pa.list_(pa.int32())),
        ("segments", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()),
                                         ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("ancestors", interval)]))),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())])))])
    return (whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInArrow(pack, SAMPLES))


def conversations_in(sample: dict, vocabulary: MergeRounds) -> Iterator[tuple[int | None, str, str]]:
    """(conv_id, formatted conversation, text under the loss mask) of each conversation of a sample."""
    tokens, segments = np.asarray(sample["tokens"], np.int32), sample["segments"]
    turns = {s["start"]: (s["end"], vocabulary.decode(tokens[s["start"]:s["end"]]),
                          "" if s["loss_start"] is None else unescaped(vocabulary.decode(tokens[s["loss_start"]:s["loss_end"]])))
             for s in segments}
    for end in sample["conversations"]:
        last = segments[end["segment"]]
        parts, loss = [], []
        for interval in [*last["ancestors"], last]:
            at = interval["start"]
            while at < interval["end"]:  # the turns that the interval joins
                at, turn, learned = turns[at]
                parts.append(turn)
                loss.append(learned)
        yield end["conv_id"], "".join(parts), "".join(loss)


def read_conversations(samples: DataFrame, vocabulary: SharedFile) -> DataFrame:
    """Size and digests of every conversation, as its turns and loss mask stand in the samples' tokens."""
    small_batches(samples.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        for batch in batches:
            for sample in batch.to_pylist():
                rows = []
                for key, chat, loss in conversations_in(sample, built(turn_tokens, vocabulary)):
                    turns = turns_of(chat)
                    joined = "".join(f"{role}\n{text}\n" for role, text in turns)
                    rows.append((key, len(turns), sha256(joined.encode()).hexdigest(), len(loss),
                                 sha256(loss.encode()).hexdigest(), len(chat)))
                types = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return samples.select("tokens", "segments", "conversations").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def chat_digests(chats: DataFrame, vocabulary: SharedFile | None = None) -> DataFrame:
    """Pack ``chats`` into samples and report each conversation as read back from them."""
    vocabulary = vocabulary or vocabulary_file(chats.sparkSession)
    return read_conversations(packed_samples(chats, vocabulary), vocabulary)
