"""Packing documents into training sequences by best-fit decreasing.

Documents are tokenized, each followed by an end id, and cut into full windows
of the sequence length; only the rest of each document is left to be packed.
Pieces are placed from long to short, each into the open sequence with the
least room that still holds it. A segment tree over room sizes finds that
sequence in as many steps as the length has bits.

Packing runs where the documents are read: each task packs blocks of at most
`BLOCK` pieces as it goes, without a shuffle, so memory doesn't follow the
input and a lost task is simply repeated. At a few thousand pieces a block,
almost no room is left over.

Defined results: a null or empty text is just the end id; repeated rows are
packed each; an empty table gives no sequence.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ordersight.llm.tables import read_table
from ordersight.llm.words import chunks

LENGTH = 2048
END_ID = 1
BLOCK = 8192
VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# Letters that the vocabulary's rules, which compose characters and lower their case, turn into
# a letter and an accent. The accent is grouped with the marks after it.
ACCENTED = "[{}]".format("".join(
    c for c in map(chr, range(1 << 16)) if c.isalpha() and not unicodedata.normalize("NFC", c).lower().isalpha()
))
has_accented = re.compile(ACCENTED).search
# Words whose ids are remembered by a task. Beyond that, the older half is forgotten.
KNOWN_WORDS = 400_000
# Bytes of text tokenized at a time.
TEXT_BYTES = 1 << 21

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer:
    """Token ids of texts as 32-bit numbers, with the ids of words remembered.

    For vocabularies that drop white space and mark the last token of a word,
    where a text's ids are those of its words one after the other. A word of
    letters and the marks after it are tokenized apart. New words of letters
    are tokenized many at a time, as one text that is cut again at the marked
    tokens; others one by one.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def look_up(self, parts: list[str]) -> list[bytes]:
        """The ids of words, or parts of words, that are all different."""
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        new = [p for p in parts if p not in self.known]
        letters = [p for p in new if p.isalpha() and (p.isascii() or not has_accented(p))]
        # Unlike `encode`, this keeps no places in the text.
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(ends) == len(letters):
            data = ids.tobytes()
            self.known.update(zip(letters, (data[a:b] for a, b in zip([0, *ends], ends))))
        # Also all letters, if the vocabulary's own rules don't take one of them for a letter.
        if len(ends) != len(letters) or len(letters) < len(new):
            self.known.update((p, self._ids(p).tobytes()) for p in new if p not in self.known)
        return list(map(self.known.__getitem__, parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's begin, with one more entry for the end.

        Each distinct word is looked up once; its ids are then copied to all its places. Any
        white space but ASCII's stays in its word, where the vocabulary's own rules split it.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        whole = words.dictionary
        body = pc.utf8_rtrim(whole, characters=string.punctuation)
        apart = pc.and_not(pc.utf8_is_alpha(body), pc.match_substring_regex(whole, ACCENTED))
        marks = pc.if_else(apart, pc.replace_substring_regex(whole, f"^[^{re.escape(string.punctuation)}]+", ""), "")
        parts = pa.concat_arrays([pc.if_else(apart, pc.utf8_lower(body), whole), marks]).dictionary_encode()

        ids = pa.array(self.look_up(parts.dictionary.to_pylist()), pa.large_binary())
        bodies, after = (ids.take(parts.indices[i : i + len(whole)]) for i in (0, len(whole)))
        placed = pc.binary_join_element_wise(bodies, after, pa.scalar(b"", pa.large_binary())).take(words.indices)
        _, offsets, data = placed.buffers()
        ends = np.frombuffer(offsets, np.int64, len(placed) + 1) // 4 if len(placed) else np.zeros(1, np.int64)
        tokens = np.frombuffer(data, "<u4", ends[-1]) if ends[-1] else np.zeros(0, "<u4")
        return tokens, ends[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that each finds the words of those before it."""
    return WordTokenizer(path)


class Room:
    """Open sequences by the room left in them: a segment tree counting sequences per room size."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the tightest (room, sequence) with at least `need` room."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], length: int = LENGTH) -> list[tuple[int, int]]:
    """For each piece its sequence, numbered from 0, and its offset there."""
    room, places, sequences = Room(length), [(0, 0)] * len(lengths), 0
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        free, sequence = room.take(lengths[piece]) or (length, sequences)
        sequences += sequence == sequences
        places[piece] = (sequence, length - free)
        if free > lengths[piece]:
            room.add(free - lengths[piece], sequence)
    return places


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, payload: Callable[[bytes], object] = bytes, payload_type: str = "ids binary") -> DataFrame:
    """Every piece of every document with its sequence and offset.

    `payload` turns a piece's ids (little-endian 32-bit) into the last column,
    whose name and type are `payload_type`: by default the ids themselves.
    """
    types = {"binary": pa.binary(), "bigint": pa.int64()}
    fields = [*((f.split()[0], pa.int64()) for f in PIECES.split(", ")), (payload_type.split()[0], types[payload_type.split()[1]])]
    schema = pa.schema(fields)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(vocabulary), END_ID.to_bytes(4, "little")
        # Tasks number their sequences apart from each other.
        first, pieces = TaskContext.get().partitionId() << 40, []

        def packed() -> pa.RecordBatch:
            nonlocal first, pieces
            places = best_fit_decreasing([p[2] for p in pieces], length)
            rows = [(*p[:4], first + sequence, offset, p[4]) for p, (sequence, offset) in zip(pieces, places)]
            first, pieces = first + 1 + max(sequence for sequence, _ in places), []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            for part in chunks(batch, size=TEXT_BYTES):
                ids, edges = tokenizer.encode(part.column("text"))
                for doc, begin, stop in zip(part.column("doc_id").to_pylist(), edges, edges[1:]):
                    tokens = ids[begin:stop].tobytes() + end
                    total = len(tokens) // 4
                    for start in range(0, total, length):
                        piece = tokens[4 * start : 4 * (start + length)]
                        pieces.append((doc, start, len(piece) // 4, total, payload(piece)))
                        if len(pieces) == BLOCK:
                            yield packed()
        if pieces:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, f"{PIECES}, {payload_type}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, default_vocabulary(), payload=zlib.crc32, payload_type="ids_crc32 bigint")
