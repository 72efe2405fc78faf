"""Byte-level BPE as a finite-state transducer that is built while it runs.

A token may follow another only if encoding their joined bytes gives back the same
two tokens. Given that rule, every prefix of a piece has exactly one last token, so a
left-to-right machine can encode: its configurations are the vocabulary words that may
still be growing, each with the token before it. A token is certain once no word that began
before its end is still growing; the longest word in the vocabulary bounds that wait.
States and transitions are determinised when first met, then looked up.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.common import by_length

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_IDS = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
BYTES = [bytes([b]) for b in range(256)]
LOOKAHEAD = 1024
MAX_STATES = 300_000
MAX_PIECES = 300_000
BATCH_CHARS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary ranks from a local file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Encodes pieces of text; ``ranks`` are the merges in order of priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.words = {rank: word for word, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.growing = {word[:i] for word in ranks for i in range(1, len(word))}
        self.joins: dict[int, bool] = {}
        self.edges: dict[int, list[tuple[bytes, int]]] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states; they are built again as texts need them."""
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: dict[int, tuple[int, int]] = {}
        self.start = self._state(((b"", -1),))

    def _state(self, configurations: tuple) -> int:
        number = self.numbers.setdefault(configurations, len(self.states))
        if number == len(self.states):
            self.states.append(configurations)
        return number

    def halves(self, word: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes ``word``."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i)
                        for i in range(len(parts) - 1))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) edge of a token while it is merged.

        Each part comes with the rank of the merge that makes it, a single byte with -1,
        largest part first.
        """
        key = token << 1 | side
        if key not in self.edges:
            word, parts = self.words[token], []
            while len(word) > 1:
                parts.append((word, self.ranks[word]))
                word = self.halves(word)[side]
            self.edges[key] = parts + [(word, -1)]
        return self.edges[key]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether the border between two tokens survives the merging of their joined bytes.

        It does unless two parts that touch there have a merge that comes before the
        merges which use them up inside their own tokens.
        """
        if first < 0:
            return True
        key = first << 32 | second
        known = self.joins.get(key)
        if known is None:
            if len(self.joins) > MAX_STATES * 2:
                self.joins.clear()
            known = self.joins[key] = not self._merges_across(self.edge(first, 1), self.edge(second, 0))
        return known

    def _merges_across(self, left: list[tuple[bytes, int]], right: list[tuple[bytes, int]]) -> bool:
        i, j, end = len(left) - 1, len(right) - 1, len(self.ranks)
        while True:
            left_end = left[i - 1][1] if i else end
            right_end = right[j - 1][1] if j else end
            across = self.ranks.get(left[i][0] + right[j][0], end)
            if across < left_end and across <= right_end and across < end:
                return True
            if not i and not j:
                return False
            if left_end <= right_end:  # of equal merges the left one comes first
                i -= 1
            else:
                j -= 1

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and the token that ends with ``byte`` if the piece ends there."""
        tail, following, ended = BYTES[byte], [], -1
        for word, before in self.states[state]:
            word += tail
            if ended < 0 and word in self.ranks and self.may_follow(before, self.ranks[word]):
                ended = self.ranks[word]
            if word in self.growing:
                following.append((word, before))
        following.append((b"", ended))
        return self._state(tuple(following)), ended

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Run the machine over one piece.

        At each byte it notes the one token that may end there. A noted token is certain as
        soon as no word that began before its end can still grow; the tokens are
        written by stepping back over the notes from such a point.
        """
        state, moves, notes, tokens, written = self.start, self.moves, [], [], 0
        for byte in piece.encode("utf-8", "surrogatepass"):
            move = moves.get(state << 8 | byte)
            if move is None:
                move = moves[state << 8 | byte] = self._move(state, byte)
            state, ended = move
            notes.append(ended)
            if len(notes) - written > LOOKAHEAD and len(self.states[state]) == 1:
                tokens += self._settled(notes, written)
                written = len(notes)
        tokens += self._settled(notes, written)
        if len(self.states) > MAX_STATES:
            self.reset()
        return tuple(tokens)

    def _settled(self, notes: list[int], start: int) -> list[int]:
        end, back, words = len(notes), [], self.words
        while end > start:
            back.append(notes[end - 1])
            end -= len(words[back[-1]])
        return back[::-1]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the paths of short pieces met before are looked up."""
        pieces = self.split.findall(text)
        known, at = self.known, -1
        paths = list(map(known.get, pieces))
        for _ in range(paths.count(None)):
            at = paths.index(None, at + 1)
            piece = pieces[at]
            path = paths[at] = known.get(piece) or self.older.get(piece) or self.encode_piece(piece)
            if len(piece) < 40:
                known[piece] = path
        if len(known) > MAX_PIECES:  # pieces still in use come back from the older table
            self.known, self.older = {}, known
        return list(chain.from_iterable(paths))


def decode_stream(ids: Iterable[int], words: dict[int, bytes], errors: str = "replace",
                  chunk: int = 4096) -> Iterator[str]:
    """Text of a stream of token ids.

    The UTF-8 state machine keeps the first bytes of a character that a later token
    completes, so no character is split.
    """
    machine, tokens = codecs.getincrementaldecoder("utf-8")(errors), map(words.__getitem__, ids)
    while part := b"".join(islice(tokens, chunk)):
        yield machine.decode(part)
    yield machine.decode(b"", True)


_machines: dict[str, Transducer] = {}


def _machine(ranks: dict[bytes, int], name: str) -> Transducer:
    """One transducer per Python worker and vocabulary, so that all its tasks share the states."""
    if name not in _machines:
        _machines.clear()
        _machines[name] = Transducer(ranks)
    return _machines[name]


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int), the encoding of each whole text.

    ``vocabulary`` is the path of a rank file. No special tokens are used. A null or empty
    text has no tokens; repeated rows have equal tokens; an empty table gives an empty
    result. A column of ``docs`` named token_ids is replaced. The vocabulary is sent to
    every executor once; its size is fixed by its file. With ``decoded``, ``text_col`` becomes
    what decoding its tokens gives back, in the same pass.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    docs = docs.drop("token_ids")
    place = docs.columns.index(text_col)

    def run(batches):
        machine = _machine(ranks.value, vocabulary)
        for batch in chain.from_iterable(by_length(batch, place, BATCH_CHARS) for batch in batches):
            ids = [np.array(machine.encode(text.as_py() or ""), dtype=np.int32) for text in batch[text_col]]
            if decoded:
                texts = ["".join(decode_stream(row.tolist(), machine.words)) for row in ids]
                batch = batch.set_column(place, text_col, pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, TOKEN_IDS]))


def decode_tokens(encoded: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col`` made anew from ``token_ids``; null ids give an empty text."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    columns = [c for c in encoded.columns if c != text_col]

    def run(batches):
        words = {rank: word for word, rank in ranks.value.items()}
        for batch in batches:
            texts = ["".join(decode_stream(ids.as_py() or (), words)) for ids in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], pa.array(texts, pa.string())],
                                             [*columns, text_col])

    schema = T.StructType([*[encoded.schema[c] for c in columns], T.StructField(text_col, T.StringType())])
    return encoded.mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 of the ids (32-bit little-endian) and of the decoded bytes.

    Encodes and decodes in one pass, so neither ids nor texts leave the task that read them.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches):
        machine = _machine(ranks.value, vocabulary)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = machine.encode(text.as_py() or "")
                decoded = hashlib.sha256()
                for part in decode_stream(ids, machine.words):
                    decoded.update(part.encode())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest())
                of_text.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
